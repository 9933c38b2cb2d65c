"""Search from all vertices at once under any rule, with each search restricted to its region."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.operators.arcs import one_hop_labels
from wayfold.operators.regions import find_regions
from wayfold.plans.scratch import Saved
from wayfold.plans.search import Rule, Search


def search_all_sources(
    search: Search,
    build_seeds: Callable[[DataFrame], DataFrame] = one_hop_labels,
    max_steps: int | None = None,
    final_rule: Rule | None = None,
) -> DataFrame:
    """Run ``search`` with seed labels built from all its arcs, and return the final labels.

    ``build_seeds`` converts arcs to merged labels and preserves their other columns. Labels for the same pair from
    different regions are merged by ``final_rule``, which is required if the search's rule only compares within a step.
    """
    regions = find_regions(search.arcs, search.match)
    if not regions:
        return search.run(build_seeds(search.arcs.df), max_steps).labels

    def run_search(arcs: Saved, partition_col: str | None = None) -> DataFrame:
        traversable_arcs = arcs.derive(
            arcs.df.where(~F.col("_own") | ~regions.is_shared("tail")).drop("_own")
        )
        extra_keys = [partition_col] if partition_col else []
        region_search = replace(
            search,
            arcs=traversable_arcs,
            keys=[*extra_keys, *search.keys],
            match=[*extra_keys, *search.match],
            part=partition_col,
        )
        return region_search.run(
            build_seeds(arcs.df.where("_own").drop("_own")), max_steps
        ).labels.drop("_region")

    results = [run_search(regions.small, "_region")] + (
        [run_search(regions.rest)] if regions.rest else []
    )
    final_search = replace(search, rule=final_rule or search.rule)
    return regions.reunite(
        results,
        lambda labels: final_search.merge(labels.withColumn("fresh", F.lit(True))),
    )
