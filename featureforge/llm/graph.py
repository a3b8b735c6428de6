"""Connected components of a link table, with no group of links gathered in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureforge.llm.storage import stored


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """Links ``(node, other)`` with the smallest ``other`` of each node beside them.

    Aggregating and joining back, rather than a window, lets Spark combine a hub's links before
    the shuffle and split its partition in the join.
    """
    lowest = links.groupBy("node").agg(F.min("other").alias("lowest"))
    return links.join(lowest, "node")


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """One row ``(node, component)`` per linked node; the component is its smallest node.

    Alternates the large-star and small-star steps, which re-hang every node below the smallest
    neighbour until the links form one star per component. The rounds grow with the logarithm of
    the component size, so long chains end quickly. Links to oneself and links with a null end are
    ignored, and a table without links gives an empty result.
    """
    current = stored(
        links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("other"))
        .filter(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("node") != F.col("other")))
        .distinct(),
        "links",
    )
    before = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return current.select("node", F.col("other").alias("component")).union(
                current.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct())
        before = state
        both = current.union(current.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _smallest_neighbour(both).filter(F.col("other") > F.col("node")).select(
            F.col("other").alias("node"), F.least("node", "lowest").alias("other")).distinct()
        small = _smallest_neighbour(large)
        current = stored(
            small.filter(F.col("other") != F.col("lowest")).select(F.col("other").alias("node"), F.col("lowest").alias("other"))
            .union(small.select("node", F.col("lowest").alias("other")))
            .distinct(),
            "links",
        )
