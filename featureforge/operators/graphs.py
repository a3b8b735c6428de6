"""Weighted influence and connected groups in graphs whose nodes are named by strings.

Both repeat a join along the edges until nothing moves. Each pass is written to the shared work
folder, which cuts the lineage; only counts and totals reach the session. They are added up from the written
tables: a session that has observed a query cannot be serialised any more, and the classifiers of
MLlib that keep a training summary take their session along to the tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureforge.session import run_path


def influence(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """``(account, influence)`` for every end of ``edges`` (src, dst, weight; one row per pair).

    An account passes ``damping`` of its influence on along its edges, by weight. What is left, and
    the influence of accounts without edges out, is shared evenly by all. The influences sum to 1.
    Passes end when none of them changes by more than the share ``tolerance``; what later passes would
    still add shrinks by ``damping`` each time.
    """
    spark = edges.sparkSession
    folder = run_path(spark, "influence")
    totals = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    edges.join(totals, "src").select("src", "dst", (F.col("weight") / F.col("total")).alias("share")).write.parquet(f"{folder}/shares")
    shares = spark.read.parquet(f"{folder}/shares")
    ends = shares.select(F.col("src").alias("account"), F.lit(True).alias("sends")).unionAll(
        shares.select("dst", F.lit(False)))
    ends.groupBy("account").agg(F.max("sends").alias("sends")).write.parquet(f"{folder}/accounts")
    accounts = spark.read.parquet(f"{folder}/accounts")
    n, idle = accounts.agg(F.count(F.lit(1)), F.count_if(~F.col("sends"))).first()
    current = accounts.withColumn("influence", F.lit(1.0 / max(n, 1)))
    idle, change, step = idle / max(n, 1), 1.0 if n else 0.0, 0
    while change > tolerance:
        received = (shares.join(current, shares["src"] == current["account"])
                    .groupBy("dst").agg(F.sum(F.col("influence") * F.col("share")).alias("received")))
        even = (1 - damping + damping * idle) / n
        current.join(received, F.col("account") == F.col("dst"), "left").select(
            "account", "sends", F.col("influence").alias("before"),
            (F.lit(even) + damping * F.coalesce("received", F.lit(0.0))).alias("influence")).write.parquet(f"{folder}/pass-{step}")
        current = spark.read.parquet(f"{folder}/pass-{step}")
        change, idle = current.agg(F.max(F.abs(F.col("influence") / F.col("before") - 1)),
                                   F.sum(F.when(~F.col("sends"), F.col("influence")).otherwise(0.0))).first()
        current, step = current.drop("before"), step + 1
    return current.select("account", "influence")


def connected_groups(pairs: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``pairs`` (a, b): the smallest node it reaches.

    Every node links its larger neighbours to the smallest one it knows, then its smaller ones. The
    links end as stars around the roots, after a number of passes that grows with the logarithm of
    the longest path, and no step gathers the neighbours of a node.
    """
    spark = pairs.sparkSession
    folder = run_path(spark, "connected-groups")
    links = pairs.filter("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    before, step = None, 0
    while True:
        both = links.unionAll(links.select("low", "high")).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        links = both.filter("other > node").join(lowest, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        lowest = links.groupBy("high").agg(F.min("low").alias("least"))
        joined = links.join(lowest, "high")
        links = joined.select(F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low")).alias("high"),
                              F.col("least").alias("low")).distinct()
        links.write.parquet(f"{folder}/pass-{step}")
        links = spark.read.parquet(f"{folder}/pass-{step}")
        after, step = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first(), step + 1
        if after == before:
            return links.toDF("node", "root").unionAll(links.select("low", "low").distinct())
        before = after
