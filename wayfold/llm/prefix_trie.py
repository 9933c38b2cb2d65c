"""Build a prefix trie over conversation turns and compute the tokens that prefix sharing would save.

A *node* is a distinct prefix of turns, and its *members* are the conversations that start with it. A node is
keyed by its ``depth`` and by ``conv_id``, the smallest member id. That member is the node's *owner*.

1. Map each conversation to the SHA-256 digests of its prefixes. No text is shuffled.
2. Count the digests with a count-min sketch. An estimate of one guarantees that a node and all its descendants have
   a single member. These *tail* nodes are generated locally from the conversation's row.
3. Group the prefixes before the tail by their full digest.
4. For each grouped node, every member emits its contribution from the nodes it owns in that subtree. Summing these
   gives all subtree totals in a single aggregation, regardless of trie depth or members per node.
"""

import hashlib
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfold.llm.count_min import build_count_min_sketch
from wayfold.llm.documents import store
from wayfold.plans.joins import skew_join
from wayfold.plans.scratch import Saved

NODE_KEY = ["conv_id", "depth"]
_METRIC_COLUMNS = ["n_convs", "n_ends", "n_children", "n_leaves", "saved_tokens"]
_ROOT_DIGEST = bytes(32)


class Trie(NamedTuple):
    """Trie nodes split across two DataFrames, ``grouped`` and ``tails``, both with these columns:

    * ``conv_id``, ``depth`` and ``parent_conv_id``, which is null for the root;
    * ``n_convs`` (member count), ``n_ends`` (members that end at this node) and ``n_children``;
    * ``n_leaves`` and ``saved_tokens``, summed over the node and its descendants. Each node saves the tokens of
      its last turn ``n_convs - 1`` times.

    ``ends`` holds the node key and ``member`` for each conversation that ends at a grouped node.
    """

    grouped: DataFrame
    tails: DataFrame
    ends: DataFrame

    @property
    def nodes(self) -> DataFrame:
        return self.grouped.unionByName(self.tails)


def build_prefix_trie(
    turns: DataFrame, conv_ids: DataFrame | None = None, tokens: Column | None = None
) -> Trie:
    """Build the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), comparing turns by role and text.

    ``conv_ids`` may list additional conversations; those without turns end at the root. ``tokens`` is the size
    of a turn and defaults to the number of code points in its text.

    A null role or text is treated as empty. Turns are ordered by ``turn``, nulls first, with ties broken by digest.
    Duplicate rows count as separate turns, rows with a null ``conv_id`` are dropped, and other columns are ignored.
    With no conversations the trie has no nodes, not even a root. Texts of any length are hashed in full before the
    shuffle, and a single task then holds all of a conversation's digests, two per turn.
    """
    paths = _build_prefix_paths(
        turns, conv_ids, F.length("text") if tokens is None else tokens
    )
    sketch = build_count_min_sketch(paths.df, "hashes", paths.stats["n_prefixes"])
    pruned = sketch.with_first_single(paths, "conv_id", "hashes").select(
        "conv_id",
        (F.size("digests") - 1).alias("n_turns"),
        F.col("first_single").alias("n_shared"),
        F.slice(
            F.arrays_zip(F.col("digests").alias("digest"), "tokens"),
            1,
            F.col("first_single"),
        ).alias("shared"),
    )
    pruned = store(pruned, n_visits=F.zeroifnull(F.sum("n_shared")))
    paths.discard()

    members = _build_node_members(pruned)
    # A tail's root has a grouped node as its parent, so only its descendants can derive their parent locally.
    tail_roots = members.df.where("depth = n_shared - 1 AND depth < n_turns")
    tail_roots = tail_roots.selectExpr(
        "member AS conv_id",
        "n_turns",
        "depth + 1 AS depth",
        "conv_id AS parent_conv_id",
    )
    start_depth = F.when(F.col("n_shared") > 0, F.col("n_shared") + 1).otherwise(0)
    depths = F.explode(
        F.when(start_depth <= F.col("n_turns"), F.sequence(start_depth, "n_turns"))
    ).alias("depth")
    descendants = pruned.df.select("conv_id", "n_turns", depths).selectExpr(
        "*", "if(depth > 0, conv_id, NULL)"
    )
    ends = members.df.where("depth = n_turns").select(*NODE_KEY, "member")
    return Trie(
        _aggregate_grouped_nodes(members),
        _build_singleton_nodes(tail_roots.union(descendants)),
        ends,
    )


def with_last_turns(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the ``role`` and ``text`` of each node's last turn, null for the root. This stores each shared turn once."""
    depth = F.row_number().over(
        Window.partitionBy("conv_id").orderBy("turn", _turn_digest())
    )
    numbered = turns.dropna(subset="conv_id").select(
        "conv_id", depth.alias("depth"), *_role_and_text()
    )
    return nodes.join(numbered, NODE_KEY, "left")


def _role_and_text() -> list[Column]:
    return [F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]


def _turn_digest() -> Column:
    role, text = _role_and_text()
    return F.unhex(F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256))


def _build_prefix_paths(
    turns: DataFrame, conv_ids: DataFrame | None, tokens: Column
) -> Saved:
    """Compute each conversation's prefix ``digests``, 64-bit ``hashes`` and per-turn ``tokens``, indexed by depth."""
    step = F.struct(
        "turn",
        _turn_digest().alias("digest"),
        F.zeroifnull(tokens).cast("long").alias("tokens"),
    )
    steps = turns.select("conv_id", step.alias("step"))
    if conv_ids is not None:
        steps = steps.unionByName(conv_ids.select("conv_id"), allowMissingColumns=True)
    sorted_steps = F.sort_array(F.collect_list("step")).alias("steps")
    grouped = steps.dropna(subset="conv_id").groupBy("conv_id").agg(sorted_steps)

    def hash_prefixes(conversations: pa.Array) -> pa.Array:
        def extend_hash(prefix_digest: bytes, turn_digest: bytes) -> bytes:
            return hashlib.sha256(prefix_digest + turn_digest).digest()

        chains = [
            list(accumulate(turns, extend_hash, initial=_ROOT_DIGEST))
            for turns in conversations.to_pylist()
        ]
        digests = pa.array(chains, pa.list_(pa.binary()))
        hashes = pa.ListArray.from_arrays(
            digests.offsets, np.frombuffer(b"".join(map(b"".join, chains)), "<i8")[::4]
        )
        return pa.StructArray.from_arrays([digests, hashes], ["digests", "hashes"])

    prefixes = F.arrow_udf(hash_prefixes, "digests array<binary>, hashes array<long>")(
        "steps.digest"
    ).alias("prefixes")
    paths = grouped.select(
        "conv_id", prefixes, F.array_prepend("steps.tokens", 0).alias("tokens")
    )
    return store(
        paths.select("conv_id", "prefixes.*", "tokens"),
        n_prefixes=F.zeroifnull(F.sum(F.size("tokens"))),
    )


def _build_node_members(pruned: Saved) -> Saved:
    """Return one row per grouped node and ``member``. The skew join splits hot keys, such as the root."""
    n_rows = pruned.stats["n_visits"]
    shared = F.posexplode("shared").alias("depth", "prefix")
    members = pruned.df.select(
        F.col("conv_id").alias("member"), "n_turns", "n_shared", shared
    )
    members = members.select(
        "member", "n_turns", "n_shared", F.col("depth").cast("long"), "prefix.*"
    )
    is_leaf = F.bool_and(F.col("depth") == F.col("n_turns")).alias("is_leaf")
    nodes = members.groupBy("digest").agg(
        F.min("member").alias("conv_id"), F.count("*").alias("n_convs"), is_leaf
    )
    return store(
        skew_join(members, store(nodes, n_rows), ["digest"]).drop("digest"), n_rows
    )


def _aggregate_grouped_nodes(members: Saved) -> DataFrame:
    bottom_up_window = Window.partitionBy("member").orderBy(F.desc("depth"))
    subtree_window = bottom_up_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_owner = F.col("conv_id") == F.col("member")
    has_next_turn = F.col("depth") < F.col("n_turns")
    saved_tokens = F.when(is_owner, (F.col("n_convs") - 1) * F.col("tokens")).otherwise(
        0
    )
    contributions = members.df.select(
        *NODE_KEY,
        F.lead("conv_id").over(bottom_up_window).alias("parent_conv_id"),
        F.lit(1).alias("n_convs"),
        (~has_next_turn).alias("n_ends"),
        F.coalesce(F.lag(is_owner).over(bottom_up_window), has_next_turn).alias(
            "n_children"
        ),
        F.first(has_next_turn | (is_owner & F.col("is_leaf")))
        .over(subtree_window)
        .alias("n_leaves"),
        F.sum(saved_tokens).over(subtree_window).alias("saved_tokens"),
    )
    totals = (F.sum(F.col(name).cast("long")).alias(name) for name in _METRIC_COLUMNS)
    return store(
        contributions.groupBy(*NODE_KEY, "parent_conv_id").agg(*totals), members.rows
    ).df


def _build_singleton_nodes(nodes: DataFrame) -> DataFrame:
    is_leaf = F.col("depth") == F.col("n_turns")
    values = F.lit(1), is_leaf, ~is_leaf, F.lit(1), F.lit(0)
    metrics = (
        value.cast("long").alias(name)
        for name, value in zip(_METRIC_COLUMNS, values, strict=True)
    )
    return nodes.select(
        "conv_id", F.col("depth").cast("long"), "parent_conv_id", *metrics
    )
