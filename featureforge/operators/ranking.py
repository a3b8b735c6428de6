"""Global order without a one-partition window: positions, prefix sums, top-k.

Positions over a whole table (contiguous folds, time-ordered splits) and running sums over a
score axis (ROC curves, AUC) are the places where a naive plan would put every row into a
single task. Here the table is range-partitioned, each range is numbered or summed locally, and
a small per-range offset table (one row per range) stitches the pieces together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureforge.functions.columns import join_null_safe
from featureforge.session import checkpoint_root


def _orders(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def row_positions(
    df: DataFrame,
    order: Sequence[str | Column],
    position_col: str = "position",
    num_ranges: int | None = None,
) -> tuple[DataFrame, int]:
    """1-based position of every row in ``order`` (which must be a total order), and the row count.

    The rows are range-partitioned on the order, numbered inside each range, then shifted by the
    sizes of the preceding ranges. The numbered table is checkpointed to the shared checkpoint
    folder so that a re-executed task sees the same range assignment. Only the per-range counts
    (one row per range) travel to the driver.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    if num_ranges is None:
        num_ranges = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    cols = _orders(order)
    tagged = (
        df.repartitionByRange(max(1, num_ranges), *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_ff_pid", F.spark_partition_id())
        .withColumn("_ff_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    stats = tagged.groupBy("_ff_pid").agg(F.count(F.lit(1)).alias("n"), F.min("_ff_mid").alias("m0")).collect()
    stats = sorted((r["_ff_pid"], r["n"], r["m0"]) for r in stats)
    offsets, running = [], 0
    for pid, n, m0 in stats:
        offsets.append((pid, running, m0))
        running += n
    if not offsets:
        return tagged.drop("_ff_pid", "_ff_mid").withColumn(position_col, F.lit(None).cast("long")), 0
    off_df = spark.createDataFrame(offsets, "_ff_pid int, _ff_off long, _ff_m0 long")
    out = (
        tagged.join(F.broadcast(off_df), "_ff_pid")
        .withColumn(position_col, (F.col("_ff_off") + F.col("_ff_mid") - F.col("_ff_m0") + 1).cast("long"))
        .drop("_ff_pid", "_ff_mid", "_ff_off", "_ff_m0")
    )
    return out, running


def contiguous_fold(position: Column, n: int, k: int) -> Column:
    """Fold 0..k-1 of a 1-based position: k contiguous runs, the first n mod k one row longer."""
    q, r = divmod(n, k)
    big = r * (q + 1)
    p0 = position - 1
    if q == 0:
        return p0.cast("int")
    return (
        F.when(p0 < big, F.floor(p0 / (q + 1)))
        .otherwise(F.lit(r) + F.floor((p0 - big) / q))
        .cast("int")
    )


def prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    descending: bool = False,
    buckets: int = 64,
    inclusive: bool = False,
) -> DataFrame:
    """Per group, the sum of each value over rows strictly before (or up to) the current one.

    ``df`` must hold one row per (group, order value); pre-aggregate first. Each group's order
    axis is cut at approximate quantiles into ``buckets`` ranges; ties always share a range.
    Range totals give the offsets, a window inside each (group, range) gives the rest, so no
    task ever holds a whole group. Output columns: ``<value>_before`` (or ``<value>_upto``).
    The per-group bounds table (one row per group) is broadcast, so groups must be few: a model,
    a fold, a column name, not a user. NULL group keys form their own group.
    """
    g = list(group_cols)
    if not g:
        raise ValueError("prefix_sums needs at least one group column")
    x = F.col(order_col)
    key = -x if descending else x
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.groupBy(*g).agg(F.percentile_approx(key, probs, 10000).alias("_ff_bounds"))
    based = join_null_safe(df, F.broadcast(bounds), g, "left")
    based = based.withColumn(
        "_ff_bucket", F.size(F.filter(F.array_distinct("_ff_bounds"), lambda b: b < key))
    ).drop("_ff_bounds")
    totals = based.groupBy(*g, "_ff_bucket").agg(*[F.sum(v).alias(f"_ff_t_{v}") for v in value_cols])
    wb = Window.partitionBy(*g).orderBy("_ff_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        *g, "_ff_bucket", *[F.coalesce(F.sum(f"_ff_t_{v}").over(wb), F.lit(0)).alias(f"_ff_o_{v}") for v in value_cols]
    )
    end = 0 if inclusive else -1
    wi = Window.partitionBy(*g, "_ff_bucket").orderBy(key).rowsBetween(Window.unboundedPreceding, end)
    suffix = "upto" if inclusive else "before"
    out = join_null_safe(based, totals, [*g, "_ff_bucket"], "left")
    out = out.select(
        *[c for c in df.columns],
        *[(F.col(f"_ff_o_{v}") + F.coalesce(F.sum(v).over(wi), F.lit(0))).alias(f"{v}_{suffix}") for v in value_cols],
    )
    return out


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first k rows of each group under ``order`` (which should end in a unique tie-break)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, offset: int = 0, rank_col: str | None = "rank") -> DataFrame:
    """Global top-k (after skipping ``offset``): the sort runs as a bounded take-ordered."""
    out = df.orderBy(*order).limit(k + offset)
    if rank_col or offset:
        w = Window.orderBy(*order)
        out = out.withColumn("_ff_rank", F.row_number().over(w)).filter(F.col("_ff_rank") > offset)
        out = out.withColumn(rank_col or "_ff_rank", (F.col("_ff_rank") - offset).cast("int"))
        if rank_col != "_ff_rank":
            out = out.drop("_ff_rank")
    return out
