"""Heuristic text quality rules with versioned filtering policies.

Metrics and rules are evaluated once per document. The results table stores the metrics and a bitmask of failed
rules, so changing the policy or analysing a rule's impact never rescans the text. Only built-in Spark
expressions are used, and computing the metrics requires no shuffle.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.llm.documents import store

# Failure conditions as SQL predicates on the metrics. A rule's index is its bit position, so add new rules at the end.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbol_heavy": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "shouting": "100 * n_capitals > 50 * n_letters",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "trailing_off": "100 * n_ellipsis_lines > 30 * n_lines",
}

# The rules that each policy version enforces. Published versions are immutable.
POLICIES = {1: ("too_few_words", "repeated_phrases")}
POLICIES[2] = (*POLICIES[1], "symbol_heavy", "repeated_lines", "odd_word_length")
POLICIES[3] = (
    *POLICIES[2],
    "shouting",
    "few_letters",
    "mostly_bullets",
    "trailing_off",
)
BASE_POLICY = min(POLICIES)
LATEST_POLICY = max(POLICIES)

_WHITESPACE = " \t\n\v\f\r"
_PHRASE_WORDS = 3
_POSITION_BITS = 31


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """Compute and materialise ``doc_id``, the text metrics and ``failed_rules``, a bitmask over ``RULES``.

    Returns one row per input row, including rows with null or duplicate ids. Null or empty text gets 0 for
    every metric and fails only ``too_few_words``. Runtime per document is that of sorting its words, even for
    very long texts. Other columns are ignored, and empty input gives an empty result.
    """
    failure_bits = [
        F.when(F.expr(condition), rule_mask([name])).otherwise(0)
        for name, condition in RULES.items()
    ]
    return store(
        compute_text_metrics(docs).withColumn(
            "failed_rules", sum(failure_bits).cast("long")
        )
    ).df


def rule_mask(names: Iterable[str]) -> int:
    return sum(1 << list(RULES).index(name) for name in set(names))


def passes(version: int = LATEST_POLICY) -> Column:
    """Return a predicate for rows from :func:`evaluate_rules` that pass every rule in a policy."""
    return F.col("failed_rules").bitwiseAND(rule_mask(POLICIES[version])) == 0


def compute_rule_ablations(
    results_df: DataFrame, version: int = LATEST_POLICY
) -> DataFrame:
    """Compute each rule's impact under a policy. Returns one row per rule, or no rows for empty input.

    ``n_failed`` counts the documents that fail the rule. ``n_decided`` counts those that fail no other rule in
    the policy, and ``words_decided`` is their total word count. Disabling an ``enforced`` rule would retain
    these documents, and enabling an unenforced rule would drop them. ``fails_with`` is a bitmask of the other
    rules failed by at least one document that fails this rule.
    """
    mask_counts = results_df.groupBy("failed_rules").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rules = F.array(
        *(
            F.struct(F.lit(name).alias("rule"), F.lit(rule_mask([name])).alias("bit"))
            for name in RULES
        )
    )
    other_failures = F.col("failed_rules").bitwiseAND(F.bitwise_not("bit"))
    fails_rule = F.col("failed_rules") != other_failures
    is_only_failure = fails_rule & (
        other_failures.bitwiseAND(rule_mask(POLICIES[version])) == 0
    )
    by_rule = mask_counts.select("*", F.inline(rules)).groupBy("rule")
    return by_rule.agg(
        F.col("rule").isin(*POLICIES[version]).alias("enforced"),
        F.sum(F.when(fails_rule, F.col("docs")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(is_only_failure, F.col("docs")).otherwise(0)).alias("n_decided"),
        F.sum(F.when(is_only_failure, F.col("words")).otherwise(0)).alias(
            "words_decided"
        ),
        F.bit_or(F.when(fails_rule, other_failures).otherwise(0)).alias("fails_with"),
    )


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the metrics used by the rules. Blank lines are not counted."""
    text_df = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # A literal replace and split is several times faster than a regex that matches every word.
    normalised = reduce(
        lambda text, char: F.replace(text, F.lit(char), F.lit(" ")),
        _WHITESPACE[1:],
        F.col("text"),
    )
    parsed_df = text_df.select(
        "doc_id",
        F.array_remove(F.split(normalised, " "), "").alias("words"),
        F.length(F.replace(normalised, F.lit(" "))).alias("word_chars"),
        F.filter(
            F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_WHITESPACE)) != ""
        ).alias("lines"),
        F.array_join(
            F.regexp_extract_all(normalised, F.lit(r"[^a-z \p{Ll}]+"), 0), ""
        ).alias("not_lower_case"),
    )
    parsed_df = parsed_df.withColumn("hashed", _sorted_phrase_hashes(F.col("words")))
    parsed_df = parsed_df.withColumn(
        "phrases", _sorted_repeat_candidates(F.col("words"), F.col("hashed"))
    )
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.col("word_chars"),
        "n_symbols": _length_without("[^#*$%&|<>]+"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _n_words_in_repeats(F.col("phrases")),
        "n_lines": F.size("lines"),
        "n_letters": F.col("word_chars") - _length_without(r"\p{L}+"),
        "n_capitals": _length_without(r"\P{Lu}+"),
        "n_bullet_lines": F.size(
            F.filter(
                "lines", lambda line: F.ltrim(line).substr(1, 2).isin("- ", "* ", "• ")
            )
        ),
        "n_ellipsis_lines": F.size(
            F.filter("lines", lambda line: line.endswith("...") | line.endswith("…"))
        ),
    }
    return parsed_df.select(
        "doc_id", *(metric.cast("long").alias(name) for name, metric in metrics.items())
    )


def _length_without(pattern: str) -> Column:
    return F.length(F.regexp_replace("not_lower_case", pattern, ""))


def _phrase_at(words: Column, position: Column) -> list[Column]:
    return [F.get(words, position + offset) for offset in range(_PHRASE_WORDS)]


def _sorted_phrase_hashes(words: Column) -> Column:
    """Return a sorted array with one long per word n-gram: its hash in the high bits and position in the low bits."""

    def pack_hash_and_position(_: Column, position: Column) -> Column:
        return F.shiftleft(
            F.xxhash64(*_phrase_at(words, position)), _POSITION_BITS
        ).bitwiseOR(position)

    return F.sort_array(
        F.transform(
            F.array_repeat(F.lit(0), F.size(words) - _PHRASE_WORDS + 1),
            pack_hash_and_position,
        )
    )


def _sorted_repeat_candidates(words: Column, hashes: Column) -> Column:
    """Return the text and position of n-grams with duplicate hashes, sorted so that exact matches are adjacent."""

    def has_duplicate_hash(entry: Column, i: Column) -> Column:
        prev_xor, next_xor = (
            F.shiftright(entry.bitwiseXOR(F.get(hashes, i + step)), _POSITION_BITS)
            for step in (-1, 1)
        )
        return (prev_xor == 0) | (next_xor == 0)

    def decode_entry(entry: Column) -> Column:
        position = entry.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *_phrase_at(words, position)).alias("phrase"),
            position.alias("place"),
        )

    return F.sort_array(F.transform(F.filter(hashes, has_duplicate_hash), decode_entry))


def _n_words_in_repeats(phrases: Column) -> Column:
    def is_duplicate(entry: Column, i: Column) -> Column:
        return (entry.phrase == F.get(phrases, i - 1).phrase) | (
            entry.phrase == F.get(phrases, i + 1).phrase
        )

    repeats = F.filter(phrases, is_duplicate)
    positions = F.transform(
        repeats,
        lambda entry: F.array(
            *(entry.place + offset for offset in range(_PHRASE_WORDS))
        ),
    )
    return F.size(F.array_distinct(F.flatten(positions)))
