"""Full searches from a few landmarks, several of them to a row.

In a connected network every landmark reaches nearly every vertex. Instead of one row per landmark and
vertex, the landmarks are dealt into *lanes*, and a vertex has one row per lane with a length column for
each landmark in it. The keys, the join and the hash probe are then paid once for the whole lane.
A large network of whole lengths is searched cluster by cluster; see :mod:`wayfold.operators.clusters`.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfold.errors import LengthOverflowError
from wayfold.functions.lengths import OVERFLOW_MESSAGE
from wayfold.operators.arcs import (
    arc_endpoints,
    one_hop_labels,
    in_both_directions,
    zero_hop_labels,
    bidirectional_arcs,
)
from wayfold.operators.clusters import Clusters, is_large
from wayfold.operators.subgraphs import UNREACHABLE, Cluster
from wayfold.plans import rules
from wayfold.plans.scratch import Saved, save
from wayfold.plans.search import Search
from wayfold.schema import LONG_MAX

MAX_LANE_WIDTH = 16
_NUMBERED_PER_TASK = 100_000
# Clusters add a path to a gate, one within the cluster and one more crossing of it.
_PATHS_PER_SUM = 3
_SATURATING_SUM = f"nvl2({{0}}, coalesce(try_add({{0}}, weight), {LONG_MAX}), NULL)"


def should_use_clusters(arcs: Saved) -> bool:
    """Whether the prepared ``arcs`` are many, with whole lengths whose sums cannot overflow."""
    heaviest = arcs.stats["heaviest"]
    return (
        isinstance(heaviest, int)
        and _PATHS_PER_SUM * heaviest * (arcs.rows + 1) < LONG_MAX
        and is_large(arcs)
    )


class LandmarkSearch:
    """Searches from ``landmarks`` along prepared ``arcs``, and also against them if ``both_ways``.

    ``seats`` has the rows ``(landmark, lane, seat)``. Lanes are made as wide as possible, except that
    with broadcast arcs a lane is a task, and there should be one for each core. ``clusters`` are those of the
    arcs if they suit any, and may be handed on from earlier lanes.
    """

    def __init__(
        self,
        arcs: Saved,
        landmarks: DataFrame,
        both_ways: bool = False,
        clusters: Clusters | None = None,
    ):
        self.arcs = bidirectional_arcs(arcs) if both_ways else arcs
        self.direction = ["backward"] if both_ways else []
        heaviest = arcs.stats["heaviest"]
        self._may_overflow = (
            isinstance(heaviest, int) and heaviest * (arcs.rows + 1) >= LONG_MAX
        )
        self.clusters = clusters or (
            Clusters(arcs) if should_use_clusters(arcs) else None
        )
        distinct = save(
            landmarks.select(F.col("vertex").alias("landmark")).dropna().distinct()
        )
        count = max(distinct.rows, 1)
        lanes = math.ceil(count / MAX_LANE_WIDTH)
        if self.arcs.fits_broadcast and not self.clusters:
            lanes = max(
                lanes,
                landmarks.sparkSession.sparkContext.defaultParallelism
                // (2 if both_ways else 1),
            )
        self.width = math.ceil(count / lanes)

        groups = math.ceil(count / _NUMBERED_PER_TASK)
        group = F.pmod(F.xxhash64("landmark"), groups)
        number = F.row_number().over(Window.partitionBy(group).orderBy("landmark")) - 1
        places = {
            "lane": F.floor(number / self.width) * groups + group,
            "seat": number % self.width,
        }
        self.seats = distinct.derive(distinct.df.withColumns(places))
        self.numbers = range(groups * math.ceil(count / self.width))

    def columns(self, prefix: str) -> list[str]:
        return [f"{prefix}_{seat}" for seat in range(self.width)]

    def in_own_seat(self, value: str, prefix: str) -> list[Column]:
        """For rows that have a ``seat``: ``value`` in that seat's column and null in the others."""
        return [
            F.expr(f"if(seat = {seat}, {value}, NULL) AS {name}")
            for seat, name in enumerate(self.columns(prefix))
        ]

    def searches(self) -> Saved:
        """Each ``landmark`` with the number of its ``search``, counted seat by seat through all lanes."""
        return self.seats.select(
            "landmark", (F.col("lane") * self.width + F.col("seat")).alias("search")
        )

    def entries(self, zero_to_self: bool = True) -> DataFrame:
        """The lengths with which the searches enter each of the ``clusters``."""
        backward = "backward" if self.direction else "false AS backward"
        seeds = self._seeds(zero_to_self).selectExpr(
            "lane", backward, "vertex", *self.columns("length")
        )
        return self.clusters.entries(seeds)

    def search(self, zero_to_self: bool = True) -> DataFrame:
        """Rows ``(lane, [backward,] vertex, length_0, length_1, ...)``.

        Null means unreached, so a sum that overflows is held at the largest 64-bit value, which is an
        error if nothing beats it. Without ``zero_to_self`` a landmark's own length is its shortest cycle.
        """
        seeds = self._seeds(zero_to_self)
        if self.clusters:
            found = self.clusters.lengths(self.entries(zero_to_self)).select(
                seeds.columns
            )
            on_no_arc = seeds.join(self.clusters.degrees.df, "vertex", "anti")
            return save(found.unionByName(on_no_arc)).df.withColumn(
                "fresh", F.lit(False)
            )
        total = _SATURATING_SUM if self._may_overflow else "{0} + weight"
        longer = {name: F.expr(total.format(name)) for name in self.columns("length")}
        search = Search(
            self.arcs,
            rules.min_per_column(longer),
            keys=["lane", *self.direction],
            match=self.direction,
        )
        labels = search.start(seeds).labels
        saturated = F.array_contains(F.array(*longer), LONG_MAX)
        if self._may_overflow and not labels.where(saturated).isEmpty():
            raise LengthOverflowError(OVERFLOW_MESSAGE)
        return labels

    def unpack(self, labels: DataFrame) -> DataFrame:
        """The result of :meth:`search` with one row ``(landmark, vertex, length)`` per distance."""
        lengths = self.columns("length")
        seated = labels.select(
            "*", F.posexplode(F.array(*lengths)).alias("seat", "length")
        ).dropna(subset="length")
        return seated.join(self.seats.lookup(), ["lane", "seat"]).drop(
            "lane", "seat", "fresh", *lengths
        )

    def lists(self, landmarks: list) -> DataFrame:
        """For lanes that go both ways: every vertex's ``from_lengths`` and ``to_lengths``, in the given order."""
        numbers = self.numbers
        search_of = dict(self.searches().df.collect())
        searches = [search_of[landmark] for landmark in landmarks]
        names = {"from_lengths": False, "to_lengths": True}

        def listed(cluster: Cluster, entries: pa.Table) -> Iterator[dict]:
            columns = {"vertex": cluster.vertices.filter(cluster.own)}
            offsets = len(searches) * np.arange(cluster.own.sum() + 1, dtype=np.int32)
            for name, backward in names.items():
                lengths = (
                    cluster.lengths(entries, numbers, backward)[searches]
                    .T[cluster.own]
                    .ravel()
                )
                columns[name] = pa.ListArray.from_arrays(
                    offsets, pa.array(lengths, mask=lengths == UNREACHABLE)
                )
            yield columns

        def gathered(backward: bool) -> Column:
            wanted = f"cast(array({', '.join(map(str, searches))}) AS array<int>)"
            lane = f"try_element_at(lanes, 2 * (number DIV {self.width}) + {int(backward)})"
            return F.expr(
                f"transform({wanted}, number -> {lane}[number % {self.width}])"
            )

        if self.clusters:
            schema = f"vertex {self.clusters.vertex_type}, from_lengths array<long>, to_lengths array<long>"
            return self.clusters.apply(listed, self.entries(), schema)
        lane = F.struct(
            F.expr("2 * lane + int(backward)"), F.array(*self.columns("length"))
        )
        lanes = (
            self.search()
            .groupBy("vertex")
            .agg(F.map_from_entries(F.collect_list(lane)).alias("lanes"))
        )
        everyone = arc_endpoints(self.arcs.df).join(lanes, "vertex", "left")
        return everyone.select(
            "vertex",
            *(gathered(backward).alias(name) for name, backward in names.items()),
        )

    def _seeds(self, zero_to_self: bool) -> DataFrame:
        if zero_to_self:
            first = zero_hop_labels(
                self.arcs, self.seats.df.withColumnRenamed("landmark", "vertex")
            )
            first = in_both_directions(first) if self.direction else first
        else:
            first = one_hop_labels(self.arcs.df).join(
                self.seats.lookup(), F.col("source") == F.col("landmark")
            )
        return first.select(
            "lane", *self.direction, "vertex", *self.in_own_seat("length", "length")
        )


def search_landmarks(
    arcs: Saved, landmarks: DataFrame, zero_to_self: bool = True
) -> DataFrame:
    """Rows ``(landmark, vertex, from_length, to_length)``. Both directions run in the same jobs."""
    lanes = LandmarkSearch(arcs, landmarks, both_ways=True)
    return (
        lanes.unpack(lanes.search(zero_to_self))
        .groupBy("landmark", "vertex")
        .agg(
            F.min(F.when(~F.col("backward"), F.col("length"))).alias("from_length"),
            F.min(F.when(F.col("backward"), F.col("length"))).alias("to_length"),
        )
    )
