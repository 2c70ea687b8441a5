"""Connected components of a table of links."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.stages import written


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` of every number in ``links`` (``a``, ``b``); the component is one of its numbers.

    Each round joins every number to the neighbour that comes first in a random order, which leaves a fraction of the
    numbers, so the rounds grow with the logarithm of the longest chain. Links stay distributed throughout.
    """
    edges = written(links.where("a <> b").select("a", "b").distinct(), "links")
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        place = lambda c: F.struct(F.xxhash64(F.lit(len(steps)), c).alias("place"), F.col(c).alias("id"))
        nearest = both.groupBy("a").agg(F.min(place("b")).alias("near"))
        step = nearest.select(F.col("a").alias("id"), F.least(place("a"), "near").getField("id").alias("to"))
        step = written(step, "component-step")
        steps.append(step)
        ends = [step.select(F.col("id").alias(c), F.col("to").alias(f"{c}2")) for c in ("a", "b")]
        edges = written(
            edges.join(ends[0], "a").join(ends[1], "b").select(F.col("a2").alias("a"), F.col("b2").alias("b")).where("a <> b").distinct(), "links")
    if not steps:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component")).limit(0)
    follow = lambda known, step: known.join(
        step.select(F.col("id").alias("component"), "to"), "component", "left").select("id", F.coalesce("to", "component").alias("component"))
    return reduce(follow, steps[1:], steps[0].select("id", F.col("to").alias("component")))
