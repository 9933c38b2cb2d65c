"""Small test corpora. All text is synthetic."""

import random
import shutil
import zlib

import pandas as pd

from tests.helpers import table

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = "doc_rank doc_hash row fingerprint start score label features words found length serial shard".split()

_SYLLABLES = "ka lo mi ren tu sa vel on di ar pe shu no li gat em".split()


def make_prose(seed, n_words, syllables=_SYLLABLES):
    """Generate sentences of synthetic words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = []
    while words:
        sentence_length = rng.randint(4, 18)
        sentences.append(
            " ".join(words[-sentence_length:]).capitalize()
            + rng.choice([". ", ". ", ".\n"])
        )
        del words[-sentence_length:]
    return "".join(sentences).strip()


def make_low_quality_text(seed):
    """Generate prose corrupted in one of four ways, depending on the seed."""
    words = make_prose(seed, 150).split()
    variants = (
        " | ".join(words),
        "### ".join(words),
        "!! ".join(words[:20] * 6).upper(),
        " ".join(sorted(words[:5] * 30)),
    )
    return variants[seed % 4]


def edge_case_documents():
    """Return rows covering nulls, empty and very long texts, mixed Unicode scripts, duplicate rows and duplicate ids."""
    duplicate_text = make_prose("twice", 80)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\r\x0b\x0c"),
        (None, make_prose("no id", 70)),
        (None, None),
        (9004, duplicate_text),
        (9004, duplicate_text),
        (9005, make_prose("one id", 60)),
        (9005, make_prose("other text", 60)),
        (-7, "Ünï cödé 漢字 😀 İstanbul ΟΔΟΣ \x00 é " * 9),
        (2**63 - 1, "a"),
        (9006, make_prose("long", 60_000)),
        (9007, "z" * 3000),
    ]


def make_documents_df(spark, rows, schema=DOCUMENT_SCHEMA):
    """Create a DataFrame from ``rows`` with extra columns whose names collide with those used by the operators."""
    return table(spark, rows, schema).selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def with_held_out_labels_flipped(data_dir, output_dir, label_col, n_folds, fold):
    """Copy the documents and labels to ``output_dir``, flipping the labels of the given fold, and return its path."""
    shutil.copyfile(f"{data_dir}/documents.parquet", f"{output_dir}/documents.parquet")
    labels = pd.read_parquet(f"{data_dir}/labels.parquet")
    held_out = labels["doc_id"].map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % n_folds == fold
    )
    labels.loc[held_out, label_col] = 1 - labels.loc[held_out, label_col]
    labels.to_parquet(f"{output_dir}/labels.parquet")
    return str(output_dir)
