"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import re
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wayfold.llm.arrays import (
    LOW_BYTE_MASKS,
    sliding_uint64,
    hash_columns,
    sizes_to_offsets,
    indices_within_groups,
)
from wayfold.llm.batches import map_slices, encode_utf8
from wayfold.llm.words import NOT_SPACE, Words

ID_BYTES = 4
_SLOT_BITS = 21
_KEY_BYTES = 23
_MAX_REMEMBERED_IDS = 2**24
_LETTERS = "".join(
    letter
    for letter in map(chr, range(0x530))
    if letter.isalpha() and letter.lower().isalpha()
)
_PLAIN_WORD = re.compile(f"([{_LETTERS}]*)([.,:;!?#$%&*]*)")
_PROBE_TEXT = (
    "It's  a\tTest,\nof 12 3 words?!\r\n- and\x0bÉté\x0c\u0301 Größe ΟΔΟΣ 漢 字 ... "
)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_tokens: int = 4096, end_id: int = 1
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of ``max_tokens`` ids (the last may be shorter).

    ``tokenizer_file`` is a JSON file for the ``tokenizers`` library and only needs to exist on the driver.
    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length`` and ``ids`` (little-endian
    unsigned 32-bit integers).

    Null or empty text produces just ``end_id``. Every row is encoded, including rows with null or duplicate
    ids. Other columns are ignored, and empty input gives an empty result. Even a very long text is encoded by a
    single task, which holds all its words and token ids in memory.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive")
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )
    end_token = end_id.to_bytes(ID_BYTES, "little")
    piece_bytes = ID_BYTES * max_tokens

    def tokenize_batch(batch: pa.RecordBatch) -> Iterator[list]:
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = Encoder(tokenizer_bc.value["definition"])
        pieces = []
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(),
            tokenizer_bc.value["encoder"].encode(batch["text"].to_pylist()),
        ):
            ids += end_token
            for piece_idx, offset in enumerate(range(0, len(ids), piece_bytes)):
                piece = ids[offset : offset + piece_bytes]
                pieces.append(
                    (
                        doc_id,
                        piece_idx,
                        offset // ID_BYTES,
                        len(piece) // ID_BYTES,
                        piece,
                    )
                )
        yield list(zip(*pieces))

    texts_df = docs.select(
        F.col("doc_id").cast("long"), encode_utf8("text").alias("text")
    )
    return map_slices(
        texts_df,
        tokenize_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )


class Encoder:
    """Encodes texts as packed token ids, caching results per word when possible.

    A tokenizer that drops whitespace and splits letters from punctuation encodes each word independently.
    If a probe text confirms this behaviour, words are cached in a fixed-size hash table, and uncached plain words
    go directly to the tokenizer's model, which avoids most of the work. Otherwise, whole texts are encoded.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()
        self._as_model_input = {
            ord(letter): self._prepared(letter) for letter in _LETTERS
        }
        added_token_probes = (
            f" a{token.content}"
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = ["".join([_PROBE_TEXT, *added_token_probes]).encode()]
        self._by_word = np.array_equal(
            self._encode_by_word(probe), self._encode_whole(probe)
        )

    def encode(self, texts: list[bytes]) -> list[bytes]:
        return [
            ids.tobytes()
            for ids in (self._encode_by_word if self._by_word else self._encode_whole)(
                texts
            )
        ]

    def _forget(self) -> None:
        """Reset the cache. Each slot holds a word's key, then the offset and count of its token ids in the pool."""
        self._slots = np.zeros((2**_SLOT_BITS, 4), np.uint64)
        self._pool, self._pool_size = np.empty(_MAX_REMEMBERED_IDS, "<u4"), 0

    def _encode_whole(self, texts: list[bytes]) -> list[np.ndarray]:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [np.array(encoding.ids, "<u4") for encoding in encodings]

    def _encode_by_word(self, texts: list[bytes]) -> list[np.ndarray]:
        if self._pool_size >= _MAX_REMEMBERED_IDS:
            self._forget()
        words = Words(texts, NOT_SPACE, fold_case=False)
        keys = _cache_keys(words)
        slots = (hash_columns(*keys) >> np.uint64(64 - _SLOT_BITS)).view(np.int64)
        entries = self._slots.take(slots, axis=0)
        misses = np.flatnonzero(_is_cache_miss(entries, keys, words.sizes))

        # Each slot caches one word. Words left out by a hash collision or their length are encoded on every occurrence.
        to_cache = misses[np.unique(slots[misses], return_index=True)[1]]
        to_cache = to_cache[words.sizes[to_cache] <= _KEY_BYTES]
        self._slots[slots[to_cache]] = np.column_stack(
            [*keys[:, to_cache], self._add_to_pool(words, to_cache)]
        )
        entries[misses] = self._slots[slots[misses]]
        uncached = misses[
            _is_cache_miss(entries[misses], keys[:, misses], words.sizes[misses])
        ]
        entries[uncached, 3] = self._add_to_pool(words, uncached)

        starts = entries[:, 3].view(np.int64) >> 32
        counts = entries[:, 3].view(np.int64) & (2**32 - 1)
        ids = self._pool[np.repeat(starts, counts) + indices_within_groups(counts)]
        return [
            ids[start:end]
            for start, end in pairwise(sizes_to_offsets(counts)[words.first])
        ]

    def _add_to_pool(self, words: Words, places: np.ndarray) -> np.ndarray:
        """Encode the words at indices ``places`` into the pool. Return each offset and token count packed in a uint64."""
        spans = zip(words.starts[places].tolist(), words.ends[places].tolist())
        encoded = list(
            self._encode_words(
                words.data[start:end].decode(errors="replace") for start, end in spans
            )
        )
        counts = np.fromiter(map(len, encoded), np.int64)
        offsets = self._pool_size + sizes_to_offsets(counts)
        if offsets[-1] > len(self._pool):
            self._pool = np.resize(self._pool, offsets[-1])
        self._pool[offsets[0] : offsets[-1]] = np.fromiter(
            chain.from_iterable(encoded), np.uint32
        )
        self._pool_size = offsets[-1]
        return (offsets[:-1] * 2**32 + counts).view(np.uint64)

    def _encode_words(self, words: Iterator[str]) -> Iterator[list[int]]:
        tokenize = self._tokenizer.model.tokenize
        for word in words:
            if match := _PLAIN_WORD.fullmatch(word):
                runs = match[1].translate(self._as_model_input), match[2]
                yield [token.id for run in runs if run for token in tokenize(run)]
            else:
                yield self._tokenizer.encode(word, add_special_tokens=False).ids

    def _prepared(self, letter: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to a letter."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = (
            normalizer.normalize_str(letter) if normalizer is not None else letter
        )
        return (
            "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(normalized))
            if pre_tokenizer is not None
            else normalized
        )


def _cache_keys(words: Words) -> np.ndarray:
    """Pack each word's first ``_KEY_BYTES`` bytes into three uint64 values, with the length in the last byte."""
    view = sliding_uint64(words.data + bytes(16))
    sizes = np.minimum(words.sizes, _KEY_BYTES)
    keys = np.stack(
        [
            view[words.starts + offset] & LOW_BYTE_MASKS[np.clip(sizes - offset, 0, 8)]
            for offset in (0, 8, 16)
        ]
    )
    keys[2] |= sizes.view(np.uint64) << np.uint64(56)
    return keys


def _is_cache_miss(
    entries: np.ndarray, keys: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    return (
        (entries[:, 0] != keys[0])
        | (entries[:, 1] != keys[1])
        | (entries[:, 2] != keys[2])
        | (sizes > _KEY_BYTES)
    )
