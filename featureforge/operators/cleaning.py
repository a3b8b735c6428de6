"""Cleaning operators: sentinel handling, ordered null rules, part/whole repair, de-duplication."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureforge.functions.columns import finite_or_null


@dataclass(frozen=True)
class NullRule:
    """Blank ``targets`` where ``condition`` holds. A NULL condition keeps the values."""

    name: str
    condition: Callable[[], Column]
    targets: tuple[str, ...]


def normalize_missing(df: DataFrame, cols: Sequence[str], sentinels: Sequence = (), nan_inf: bool = True) -> DataFrame:
    """Sentinel tokens (and NaN / ±infinity for numbers) become NULL."""
    exprs = {}
    for c in cols:
        x = F.col(c)
        if nan_inf and dict(df.dtypes)[c] in ("double", "float"):
            x = finite_or_null(x)
        if sentinels:
            x = F.when(~x.isin(*sentinels) | x.isNull(), x)
        exprs[c] = x.cast(dict(df.dtypes)[c])
    return df.withColumns(exprs)


def apply_null_rules(df: DataFrame, rules: Sequence[NullRule], flag_prefix: str = "_ff_rule_") -> DataFrame:
    """Apply rules in order; each sees the results of the earlier ones.

    Adds one integer column per rule, ``<flag_prefix><i>``, holding how many non-NULL values the
    rule blanked on that row, so that per-rule change counts come from one aggregate.
    """
    out = df
    for i, rule in enumerate(rules):
        cond = rule.condition()
        changed = sum((F.when(cond & F.col(t).isNotNull(), 1).otherwise(0) for t in rule.targets), F.lit(0))
        out = out.withColumn(f"{flag_prefix}{i}", changed)
        out = out.withColumns({t: F.when(cond, F.lit(None).cast(dict(df.dtypes)[t])).otherwise(F.col(t))
                               for t in rule.targets})
    return out


def rule_change_counts(flagged: DataFrame, rules: Sequence[NullRule], flag_prefix: str = "_ff_rule_") -> DataFrame:
    """One row per rule: how many values it changed (from :func:`apply_null_rules` flags)."""
    sums = flagged.agg(*[F.sum(f"{flag_prefix}{i}").alias(f"c{i}") for i in range(len(rules))])
    pairs = F.array(*[F.struct(F.lit(i).alias("step"), F.lit(r.name).alias("rule"), F.col(f"c{i}").alias("changed"))
                      for i, r in enumerate(rules)])
    return sums.select(F.explode(pairs).alias("r")).select("r.step", "r.rule", F.col("r.changed").cast("long").alias("changed"))


def repair_part_whole(df: DataFrame, part: str, whole: str, small: float = 10.0, up: float = 1.2,
                      down: float = 0.8, count_col: str | None = None) -> DataFrame:
    """If part > whole: whole = up * part when whole < small, otherwise part = down * whole."""
    bad = F.col(part) > F.col(whole)
    tiny = F.col(whole) < small
    out = df.withColumns({
        whole: F.when(bad & tiny, F.col(part) * up).otherwise(F.col(whole)),
        part: F.when(bad & ~tiny, F.col(whole) * down).otherwise(F.col(part)),
        "_ff_fixed": F.when(bad, 1).otherwise(0),
    })
    if count_col:
        prev = F.col(count_col) if count_col in df.columns else F.lit(0)
        out = out.withColumn(count_col, prev + F.col("_ff_fixed"))
    return out.drop("_ff_fixed")


def drop_extremes(df: DataFrame, col: str) -> DataFrame:
    """Remove the rows holding the column maximum (the one-row max is broadcast)."""
    top = df.agg(F.max(col).alias("_ff_max"))
    return df.join(F.broadcast(top), how="inner").filter(F.col(col) != F.col("_ff_max")).drop("_ff_max")


def bucketize_right_closed(x: Column, edges: Sequence[float], labels: Sequence[str], default: str) -> Column:
    """Right-closed bins (e0, e1], (e1, e2], ... with labels; values outside get ``default``."""
    expr = None
    for lo, hi, lab in zip(edges[:-1], edges[1:], labels):
        cond = (x > lo) & (x <= hi)
        expr = F.when(cond, F.lit(lab)) if expr is None else expr.when(cond, F.lit(lab))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """First row per key under ``order`` (a window per key; keys should be small groups)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_ff_rn", F.row_number().over(w)).filter(F.col("_ff_rn") == 1).drop("_ff_rn")
