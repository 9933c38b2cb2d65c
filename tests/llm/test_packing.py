import os
import random
import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import assert_rows_equal, run_duckdb_query, collect_rows, table
from tests.llm.corpus import make_documents_df, edge_case_documents
from wayfold.llm import queries, tokenization
from wayfold.llm.grouping_ga import Island
from wayfold.llm.packing import EvolutionConfig, assemble_sequences, pack
from wayfold.llm.tokenization import Encoder, tokenize_into_pieces


def tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def brute_force_pieces(rows, max_tokens):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), max_tokens)):
            yield doc_id, piece, start, len(ids[start : start + max_tokens]), ids[
                start : start + max_tokens
            ].tobytes()


def count_valid_sequences(packed_df, capacity):
    sequences = defaultdict(list)
    for sequence_id, offset, length in collect_rows(
        packed_df.select("sequence_id", "offset", "length")
    ):
        sequences[sequence_id].append((offset, length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0)) and sum(
            lengths
        ) <= capacity
    return len(sequences)


def make_triplet_lengths(count):
    """Generate lengths that exactly fill ``count`` bins of size 1000, three per bin (a hard case for best fit)."""
    rng = random.Random(0)
    pairs = [(rng.randint(380, 490), rng.randint(250, 255)) for _ in range(count)]
    return [
        length
        for first, second in pairs
        for length in (first, second, 1000 - first - second)
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(name, monkeypatch):
    monkeypatch.setattr(tokenization, "_SLOT_BITS", 3)
    monkeypatch.setattr(tokenization, "_MAX_REMEMBERED_IDS", 100)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encoder = Encoder(Path(tokenizer_path(name)).read_text())
    edge_cases = [
        " ",
        "\n",
        "\x0b",
        "\x1c",
        "\x85",
        "\u0301",
        "'s",
        "Σ",
        "<|endoftext|>",
        "Word",
        "1",
        ",",
        "x" * 22,
    ]

    @settings(database=None, deadline=None, max_examples=300)
    @given(st.lists(st.sampled_from(edge_cases) | st.text(max_size=3)).map("".join))
    def assert_matches_tokenizer(text):
        ids = np.frombuffer(encoder.encode([text.encode()])[0], "<u4")
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids

    assert_matches_tokenizer()


def test_encoder_matches_tokenizer_on_low_code_points():
    text = " ".join(
        f"{char} a{char}{char}b, {char}x{char}." for char in map(chr, range(0x600))
    )
    (ids,) = Encoder(Path(tokenizer_path()).read_text()).encode([text.encode()])
    assert (
        np.frombuffer(ids, "<u4").tolist()
        == Tokenizer.from_file(tokenizer_path()).encode(text).ids
    )


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=40), st.integers(0, 99))
def test_offspring_are_valid_packings_and_respect_lower_bound(lengths, seed):
    island = Island(np.array(lengths), 20, np.random.default_rng(seed))
    child = island.mutate(
        island.cross(island.first_packing(0.0), island.first_packing(1.0))
    )
    loads = np.bincount(child, lengths)
    assert (
        0 < loads.min()
        and loads.max() <= 20
        and len(loads) >= island.fewest_bins >= sum(lengths) / 20
    )


def test_island_ga_outperforms_best_fit_decreasing(spark):
    lengths = make_triplet_lengths(60)
    n_greedy_bins = (
        Island(np.array(lengths), 1000, np.random.default_rng(0))
        .first_packing(0.0)
        .max()
        + 1
    )
    packed_df = pack(
        table(spark, [(length,) for length in lengths], "length int"),
        1000,
        EvolutionConfig(children=100),
    )
    assert 60 <= count_valid_sequences(packed_df, 1000) <= 62 < n_greedy_bins


def test_edge_case_documents_round_trip_across_shards(spark):
    rows = [
        *edge_case_documents(),
        (1, "a " * 255),
        (2, "a " * 256),
        *[(3, "same row")] * 300,
    ]
    expected = list(brute_force_pieces(rows, 256))
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, rows), tokenizer_path(), 256
    ).selectExpr("*", "'old' AS offset", "7 AS serial")
    packed_df = pack(pieces_df, 256, EvolutionConfig(shard_pieces=100))
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"), [(*row, 7) for row in expected]
    )
    sequences = dict(
        collect_rows(assemble_sequences(packed_df).select("sequence_id", "ids"))
    )
    assert len(sequences) == count_valid_sequences(packed_df, 256)
    for sequence_id, offset, ids in collect_rows(
        packed_df.select("sequence_id", "offset", "ids")
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(Exception, match="fits no sequence"):
        pack(table(spark, [(length,)], "length int"), 10)


def test_empty_input(spark):
    assert (
        collect_rows(
            pack(tokenize_into_pieces(make_documents_df(spark, []), tokenizer_path()))
        )
        == []
    )


def test_query_matches_brute_force_with_near_optimal_packing(spark, data_dir):
    expected = list(
        brute_force_pieces(
            run_duckdb_query(data_dir, "SELECT doc_id, text FROM documents")[1], 4096
        )
    )
    packed_df = queries.best_fit_packing(spark, data_dir)
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"),
        [(*row[:4], zlib.crc32(row[4])) for row in expected],
    )
    assert (
        count_valid_sequences(packed_df, 4096)
        <= 1 + 1.002 * sum(row[3] for row in expected) / 4096
    )
