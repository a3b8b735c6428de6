"""Profiling operators: exact distributed quantiles, describe, missing profile, correlations.

Exact quantiles are computed without buffering a whole group in one task: values are first
counted per (group, value), cumulative counts come from the bucketed prefix sums of
:mod:`featureforge.operators.ranking`, and each requested order statistic is picked by the one
value row whose cumulative range covers it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureforge.operators.ranking import prefix_sums


def exact_quantiles(long_df: DataFrame, group_cols: Sequence[str], value_col: str, probs: Sequence[float]) -> DataFrame:
    """Linear-interpolation quantiles (order statistics h = (n - 1) p) per group.

    Returns one row per (group, prob) with ``quantile`` (NULL-valued inputs are ignored).
    """
    g = list(group_cols)
    vals = long_df.select(*g, F.col(value_col).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    counts = vals.groupBy(*g, "_v").agg(F.count(F.lit(1)).alias("_c"))
    cum = prefix_sums(counts, g, "_v", ["_c"], inclusive=True)
    cum = cum.withColumn("_lo_rank", F.col("_c_upto") - F.col("_c"))
    n = counts.groupBy(*g).agg(F.sum("_c").alias("_n"))
    targets = n.select(*g, F.array(*[
        F.struct(F.lit(float(p)).alias("p"), (F.lit(float(p)) * (F.col("_n") - 1)).alias("h"))
        for p in probs]).alias("_t"))
    targets = targets.select(*g, F.transform("_t", lambda t: t.withField("lo", F.floor(t["h"]))
                                             .withField("hi", F.ceil(t["h"]))).alias("_t"))
    hits = cum.join(F.broadcast(targets), g).select(
        *g, "_v",
        F.filter("_t", lambda t: (t["lo"] >= F.col("_lo_rank")) & (t["lo"] < F.col("_c_upto"))).alias("_lo_hits"),
        F.filter("_t", lambda t: (t["hi"] >= F.col("_lo_rank")) & (t["hi"] < F.col("_c_upto"))).alias("_hi_hits"),
    )
    lo = hits.select(*g, "_v", F.explode("_lo_hits").alias("t")).select(*g, "t.p", "t.h", "t.lo", F.col("_v").alias("v_lo"))
    hi = hits.select(*g, "_v", F.explode("_hi_hits").alias("t")).select(*g, "t.p", F.col("_v").alias("v_hi"))
    out = lo.join(hi, [*g, "p"])
    return out.select(*g, F.col("p").alias("prob"),
                      (F.col("v_lo") + (F.col("h") - F.col("lo")) * (F.col("v_hi") - F.col("v_lo"))).alias("quantile"))


def wide_quantiles(long_q: DataFrame, group_cols: Sequence[str], names: dict[float, str]) -> DataFrame:
    """Pivot the output of :func:`exact_quantiles` to one column per probability."""
    g = list(group_cols)
    return long_q.groupBy(*g).agg(*[F.max(F.when(F.col("prob") == F.lit(p), F.col("quantile"))).alias(n)
                                    for p, n in names.items()])


def melt(df: DataFrame, ids: Sequence[str], values: Sequence[str], var_name: str = "column_name",
         value_name: str = "value") -> DataFrame:
    """Wide to long (one row per id and value column)."""
    cast = df.select(*ids, *[F.col(v).cast("double").alias(v) for v in values])
    return cast.unpivot(list(ids), list(values), var_name, value_name)


def missing_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: missing values (NULL, or NaN for floating columns) and their share of rows."""
    types = dict(df.dtypes)

    def miss(c: str) -> Column:
        x = F.col(c)
        return x.isNull() | F.isnan(x) if types[c] in ("double", "float") else x.isNull()

    one = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(miss(c)).alias(f"m_{i}") for i, c in enumerate(cols)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m_{i}").alias("missing"))
                      for i, c in enumerate(cols)])
    return one.select("_rows", F.explode(pairs).alias("r")).select(
        "r.column_name", F.col("r.missing").cast("long").alias("missing"),
        (F.col("r.missing") / F.col("_rows")).alias("fraction"))


def _nan_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def correlation(a: str, b: str) -> Column:
    """Pearson correlation over the rows where both are present; NULL if either is constant there."""
    spread = F.sqrt(F.regr_sxx(b, a)) * F.sqrt(F.regr_syy(b, a))
    return F.try_divide(F.regr_sxy(b, a), spread)


def pairwise_correlations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pairwise-complete Pearson r and row counts for every ordered pair of distinct columns.

    One aggregate computes all unordered pairs; r is NULL for fewer than 2 rows or zero variance.
    """
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        aggs.append(correlation(a, b).alias(f"r{i}"))
        aggs.append(F.count_if(both).alias(f"n{i}"))
    one = df.agg(*aggs)
    structs = []
    for i, (a, b) in enumerate(pairs):
        r = F.when(F.col(f"n{i}") >= 2, _nan_null(F.col(f"r{i}")))
        structs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), r.alias("r"),
                                F.col(f"n{i}").alias("pairs")))
        structs.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"), r.alias("r"),
                                F.col(f"n{i}").alias("pairs")))
    return one.select(F.explode(F.array(*structs)).alias("p")).select(
        "p.col_a", "p.col_b", "p.r", F.col("p.pairs").cast("long").alias("pairs"))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Long-form correlation matrix with the mean absolute correlation of each first column."""
    long = pairwise_correlations(df, cols)
    w = Window.partitionBy("col_a")
    return long.withColumn("mean_abs_a", F.avg(F.abs("r")).over(w))


def target_correlation(df: DataFrame, cols: Sequence[str], y: str) -> DataFrame:
    """Correlation of each column with ``y``, ranked by |r| (NULL last, name on ties)."""
    one = df.agg(*[correlation(c, y).alias(f"r{i}") for i, c in enumerate(cols)],
                 *[F.count_if(F.col(c).isNotNull() & F.col(y).isNotNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    structs = [F.struct(F.lit(c).alias("feature"),
                        F.when(F.col(f"n{i}") >= 2, _nan_null(F.col(f"r{i}"))).alias("r"))
               for i, c in enumerate(cols)]
    long = one.select(F.explode(F.array(*structs)).alias("p")).select("p.feature", "p.r")
    w = Window.orderBy(F.abs("r").desc_nulls_last(), "feature")
    return long.withColumn("rank", F.row_number().over(w).cast("int"))


def collinear_pairs(long_corr: DataFrame, threshold: float, upper: float = 0.999999) -> DataFrame:
    """Unordered pairs (col_a < col_b) with threshold < |r| < upper."""
    return long_corr.filter((F.col("col_a") < F.col("col_b")) & (F.abs("r") > threshold) & (F.abs("r") < upper)) \
        .select("col_a", "col_b", "r")


def drop_sparse_columns(df: DataFrame, cols: Sequence[str], limit: float,
                        keep: Sequence[str] = ()) -> tuple[DataFrame, list[str]]:
    """Drop columns whose missing share exceeds ``limit``, except those in ``keep``.

    One aggregation computes every share; only one number per column reaches the driver.
    Returns the narrowed frame and the dropped column names.
    """
    shares = df.agg(*[F.avg(F.col(c).isNull().cast("double")).alias(c) for c in cols]).first()
    dropped = [c for c in cols if c not in keep and shares[c] is not None and shares[c] > limit]
    return df.drop(*dropped), dropped
