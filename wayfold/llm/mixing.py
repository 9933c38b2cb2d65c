"""Mixing sources to target weights, with built-in functions only.

Each source is laid out as one stream of its documents, in the order of a hash. The mix reads that stream, from
its start again for every further epoch, until it has exactly the source's budget. A document's place in the
stream is a distributed prefix sum, so no task ever holds a whole source. Only sizes take part, not texts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.llm.documents import DOC_KEY, key_columns, store
from wayfold.llm.prefix_sums import with_prefix_sums
from wayfold.plans.scratch import Saved

_WORD = r"[^\x20\x09-\x0D]+"
# Matches the empty string between a word and the white space after it.
_WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def word_count(text: Column | str = "text") -> Column:
    """The number of words between ASCII white space. Null has none."""
    return F.zeroifnull(F.regexp_count(text, F.lit(_WORD))).cast("long")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Decide how much of each document goes into a mix of ``share`` times the size of all ``docs``.

    The sources divide the mix by ``weights`` (``source``, ``weight``). None is read more than ``max_epochs``
    times; what it cannot supply is divided among the others, again by weight. ``size`` gives a document's number
    of tokens, by default its words.

    Returns one row per input row: ``doc_id``, the document's key, ``source``, ``size``, ``source_size``, the
    source's ``target``, ``offset`` (the tokens before it in its source's stream) and ``taken`` (repeats counted).
    A source's ``taken`` add up to its target, rounded, and at most one of its documents is taken in part.

    Null and empty texts have size 0, as do null and negative sizes. Null is a source like any other. Repeated
    weights add up, and a source without a positive, finite weight gives nothing. If the others cannot fill the
    mix, it is smaller. Null ids are carried through, and repeated rows count as often as they occur. The result
    depends on ``seed`` but not on partitioning. Other columns are ignored, and an empty table gives no rows. A
    very long text is counted whole, by one task that holds its words at once.
    """
    if not share >= 0 or max_epochs < 1:
        raise ValueError("share must not be negative, and max_epochs must be positive")
    size = word_count() if size is None else F.greatest(size.cast("long"), F.lit(0))
    serial = F.monotonically_increasing_id().alias("serial")
    sized = store(
        docs.select("doc_id", *key_columns(), "source", size.alias("size"), serial)
    )
    targets = compute_source_targets(sized, weights, share, max_epochs)

    # The serial number only parts equal rows, so that a large group of them can span ranges.
    order = [F.xxhash64(F.lit(seed), *DOC_KEY), *DOC_KEY, "size", "serial"]
    streams = store(
        with_prefix_sums(sized, order, ["source"], offset=F.col("size")), sized.rows
    )
    sized.discard()
    rows = streams.df.withColumn("group", F.struct("source")).join(
        targets.lookup(), "group"
    )

    budget = F.round("target").cast("long")
    epoch = F.greatest("source_size", F.lit(1))
    in_last_epoch = F.least(
        "size", F.greatest(budget % epoch - F.col("offset"), F.lit(0))
    )
    taken = F.call_function("div", budget, epoch) * F.col("size") + in_last_epoch
    plan = rows.select(
        "doc_id",
        *DOC_KEY,
        "source",
        "size",
        "source_size",
        "target",
        "offset",
        taken.alias("taken")
    )
    return plan if targets.fits_broadcast else store(plan, streams.rows).df


def compute_source_targets(
    sized: Saved, weights: DataFrame, share: float, max_epochs: int
) -> Saved:
    """Each source as a ``group``, with its ``source_size`` and its ``target``, for any number of sources.

    Take the sources in the order in which a growing mix exhausts them. If all before some source are exhausted,
    the rest of the mix over the rest of the weights gives a rate. The highest of these rates is the true one.
    """
    group = F.struct("source").alias("group")
    weight = F.col("weight").cast("double")
    usable = (
        weights.where((weight > 0) & (weight < float("inf")))
        .groupBy(group)
        .agg(F.sum(weight).alias("weight"))
    )
    sizes = sized.df.groupBy(group).agg(F.sum("size").alias("source_size"))
    total, supply = (
        F.zeroifnull(F.sum(size))
        for size in ("source_size", F.when(weight > 0, F.col("source_size")))
    )
    sources = store(sizes.join(usable, "group", "left"), total=total, supply=supply)

    limit = max_epochs * F.col("source_size")
    last_first = [(limit / weight).desc(), "group"]
    summed = with_prefix_sums(
        sources.where(weight > 0), last_first, later_limits=limit, later_weights=weight
    )
    shortfall = share * sources.stats["total"] - max_epochs * sources.stats["supply"]
    rate = summed.agg(
        F.max(
            (shortfall + F.col("later_limits") + limit)
            / (F.col("later_weights") + weight)
        )
    ).first()[0]
    target = F.least(limit.cast("double"), F.zeroifnull(weight) * (rate or 0.0))
    return store(sources.df.select("group", "source_size", target.alias("target")))


def build_mixed_texts(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The texts of a mix that was planned in words: one row for each document and ``epoch`` (from 0) that reads it.

    Columns are ``doc_id``, ``source``, ``epoch``, ``n_words``, ``text`` and ``progress``. The text at which a budget
    ends is cut after its last word within it. ``progress`` runs from 0 to 1 in each source, so ordering by it
    interleaves the sources in their proportions.
    """
    texts = store(docs.select(*key_columns(), "text").dropDuplicates(DOC_KEY))
    reads = plan.where("taken > 0").join(texts.df, DOC_KEY)
    reads = reads.withColumn(
        "epoch", F.expr("explode(sequence(0, (taken - 1) div size))")
    )
    n_words = F.least("size", F.col("taken") - F.col("epoch") * F.col("size"))
    cut = F.array_join(F.slice(F.split("text", _WORD_END), 1, n_words.cast("int")), "")
    progress = (F.col("epoch") * F.col("source_size") + F.col("offset")) / F.round(
        "target"
    )
    columns = {
        "n_words": n_words,
        "text": F.when(n_words < F.col("size"), cut).otherwise(F.col("text")),
    }
    mixed = store(
        reads.withColumns(columns).select(
            "doc_id", "source", "epoch", *columns, progress.alias("progress")
        )
    )
    texts.discard()
    return mixed.df
