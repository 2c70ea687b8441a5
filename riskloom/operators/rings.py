"""Providers tied together by the patients they share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def provider_links(
    visits: DataFrame, materialize: Callable[[DataFrame, str], DataFrame], min_shared: int = 3, min_overlap: float = 0.05
) -> DataFrame:
    """``a``, ``b``, ``shared`` and ``overlap`` of providers that share at least ``min_shared`` patients.

    ``visits`` has one row per ``provider_id`` and ``beneficiary_id``. The shared patients must be at least ``min_overlap`` of
    all patients of the two.

    Two linked providers share so many patients that leaving out a few of the busiest still leaves one to meet by. Each
    provider therefore leaves out as many of those as a link can spare, so a patient that nearly every provider sees pairs
    none of them. Only pairs that can still reach the limits are then counted on the patients left out. Providers of too
    different a size never pair, since two share no more patients than the smaller one has.
    """
    sizes = visits.groupBy("provider_id").agg(F.count("*").alias("patients"))
    seen = visits.groupBy("beneficiary_id").agg(F.count("*").alias("seen_by")).where("seen_by > 1")
    common = materialize(visits.join(seen, "beneficiary_id"), "ring_patients")
    # The margin keeps rounding from asking for one patient more than the overlap needs.
    needed = F.greatest(F.lit(min_shared), F.ceil(F.col("patients") * min_overlap * (1 - 1e-12)))
    busiest_first = Window.partitionBy("provider_id").orderBy(F.desc("seen_by"))
    busy = common.groupBy("provider_id", "seen_by").agg(F.count("*").alias("n")).withColumn("n", F.sum("n").over(busiest_first))
    limits = busy.join(sizes, "provider_id").groupBy("provider_id", "patients").agg(
        F.max(F.when(F.col("n") >= needed, F.col("seen_by"))).alias("limit"),
        F.coalesce(F.max(F.when(F.col("n") < needed, F.col("n"))), F.lit(0)).alias("left_out"),
    ).where("limit is not null")
    known = materialize(common.join(limits, "provider_id"), "ring_limits")

    # Patients up to the lower of two limits are met here; the provider with that limit, ``a``, has the others left out.
    side = F.struct("limit", "provider_id", "patients", "left_out")
    met = known.where("seen_by <= limit")
    pairs = met.select("beneficiary_id", side.alias("a")).join(met.select("beneficiary_id", side.alias("b")), "beneficiary_id")
    smaller, larger = F.least("a.patients", "b.patients"), F.greatest("a.patients", "b.patients")
    alike = smaller >= larger * min_overlap * (1 - 1e-12)
    counted = pairs.where(F.expr("a < b") & alike).groupBy("a", "b").agg(F.count("*").alias("shared"))

    def close(shared: Column) -> Column:
        return (shared >= min_shared) & (shared / (F.col("a.patients") + F.col("b.patients") - shared) >= min_overlap)

    possible = materialize(counted.where(close(F.least(F.col("shared") + F.col("a.left_out"), smaller))), "ring_pairs")
    left_out = known.where("seen_by > limit").select(F.col("provider_id").alias("a_id"), "beneficiary_id")
    others = known.select(F.col("provider_id").alias("b_id"), "beneficiary_id")
    more = possible.withColumns({"a_id": F.col("a.provider_id"), "b_id": F.col("b.provider_id")}).join(left_out, "a_id").join(
        others, ["b_id", "beneficiary_id"]).select("a", "b", F.lit(1).cast("long").alias("shared"))
    shared = F.col("shared")
    return possible.unionByName(more).groupBy("a", "b").agg(F.sum("shared").alias("shared")).where(close(shared)).select(
        F.col("a.provider_id").alias("a"), F.col("b.provider_id").alias("b"), "shared",
        (shared / (F.col("a.patients") + F.col("b.patients") - shared)).alias("overlap"))


def lowest_reachable(links: DataFrame, materialize: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``id`` and ``lowest``, the first id in order that links (``a``, ``b``) lead to, for every linked id but that first one.

    Rounds hang every id's neighbours on the lowest of them, first those above it and then those below, until each
    group is a star around its lowest id. Links stay distributed, and long chains shrink by a factor each round.
    """
    step = 0
    edges = materialize(links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("lowest")).distinct(), f"ring_links_{step}")
    while not edges.select("id").union(edges.select("lowest").distinct()).groupBy("id").count().where("count > 1").isEmpty():
        both = edges.select("id", F.col("lowest").alias("other")).union(edges.select(F.col("lowest").alias("id"), F.col("id").alias("other")))
        low = both.groupBy("id").agg(F.min(F.least("id", "other")).alias("lowest"))
        above = both.where("other > id").join(low, "id").select(F.col("other").alias("id"), F.col("lowest").alias("other")).distinct()
        low = above.groupBy("id").agg(F.min("other").alias("lowest"))
        below = above.join(low, "id").where("other > lowest").select(F.col("other").alias("id"), "lowest")
        step += 1
        edges = materialize(low.union(below).distinct(), f"ring_links_{step}")
    return edges


def provider_rings(links: DataFrame, fraudulent: DataFrame, materialize: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """One row per linked provider with its ring, named after the ring's first provider, and the ring's figures.

    ``fraudulent`` has the distinct ``provider_id`` of known fraud.
    """
    links = materialize(links, "ring_links")
    ends = links.select(F.col("a").alias("provider_id"), "overlap").union(links.select("b", "overlap"))
    own = ends.groupBy("provider_id").agg(F.count("*").alias("linked_providers"), F.max("overlap").alias("highest_overlap"))
    lowest = lowest_reachable(links, materialize).withColumnRenamed("id", "provider_id")
    placed = own.join(lowest, "provider_id", "left").join(fraudulent.withColumn("fraud", F.lit(True)), "provider_id", "left")
    placed = materialize(placed.withColumn("ring_id", F.coalesce("lowest", "provider_id")), "ring_members")
    rings = placed.groupBy("ring_id").agg(F.count("*").alias("ring_size"), F.count_if("fraud").alias("known_fraud"))
    return placed.join(rings, "ring_id").select("provider_id", "ring_id", "ring_size", "linked_providers", "highest_overlap", "known_fraud")
