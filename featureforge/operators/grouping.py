"""Grouping and set helpers: collapse to "Others", group mode, transposed summaries, key overlap,
tagged unions, corrections by key, count encodings and per-entity sequence numbers.

Aggregations combine map-side before their shuffle; joins back to the rows use the aggregated
side, so a hot key costs one pre-aggregated row, not a skewed join partition. Window operators
partition by the entity keys, whose groups are one entity's history.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureforge.functions.columns import join_null_safe

OTHERS = "Others"


def collapse_other(df: DataFrame, key: str, keep: Sequence, measures: Sequence[str],
                   other: str = OTHERS) -> DataFrame:
    """Totals of ``measures`` per listed key value, with every other value (NULL included) as ``other``."""
    label = F.when(F.col(key).isin(list(keep)), F.col(key).cast("string")).otherwise(F.lit(other))
    return df.groupBy(label.alias(key)).agg(*[F.sum(m).alias(m) for m in measures])


def group_mode(df: DataFrame, keys: Sequence[str], col: str, name: str | None = None) -> DataFrame:
    """Most frequent non-NULL value of ``col`` per entity; the smallest value wins ties.

    ``mode`` keeps a count per distinct value and merges partial counts map-side, so an
    entity's buffer holds its distinct values only; NULL when the entity has none.
    """
    return df.groupBy(*keys).agg(F.mode(col, deterministic=True).alias(name or f"{col}_mode"))


def transpose_summary(df: DataFrame, key: str, measures: Sequence[str], max_groups: int = 1000) -> DataFrame:
    """One row per measure and one column per group of ``key``: a summary table turned on its side.

    ``df`` is already one row per group (a summary). Its groups become columns, so their number
    is checked against ``max_groups``; the distinct keys are the only values read by the driver.
    """
    groups = [r[0] for r in df.select(F.col(key).cast("string")).distinct().limit(max_groups + 1).collect()]
    if len(groups) > max_groups:
        raise ValueError(f"{key} has more than {max_groups} groups; a transposed table would be too wide")
    groups = sorted(g for g in groups if g is not None)
    long = df.select(F.col(key).cast("string").alias("_g"), *[F.col(m).cast("double") for m in measures]) \
        .unpivot("_g", list(measures), "measure", "value")
    return long.groupBy("measure").pivot("_g", groups).agg(F.first("value"))


def key_overlap(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(shared, only in a, only in b) distinct keys: the split-leakage check between two tables."""
    ka, kb = a.select(*keys).distinct(), b.select(*keys).distinct()
    return ka.intersect(kb), ka.subtract(kb), kb.subtract(ka)


def union_tagged(frames: Mapping[str, DataFrame], tag: str = "origin") -> DataFrame:
    """Stack tables by column name (missing columns NULL) with an origin column to split them again."""
    out = None
    for name, frame in frames.items():
        tagged = frame.withColumn(tag, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    if out is None:
        raise ValueError("no tables to stack")
    return out


def split_tagged(df: DataFrame, name: str, tag: str = "origin") -> DataFrame:
    """The rows of one origin of :func:`union_tagged`, without the tag."""
    return df.filter(F.col(tag) == name).drop(tag)


def override_by_key(df: DataFrame, patch: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Replace ``cols`` where a correction row with the same key exists.

    A correction with a NULL value leaves the original; several corrections of one key are
    resolved to the largest value, so the result does not depend on row order.
    """
    fixes = patch.groupBy(*keys).agg(*[F.max(c).alias(f"_fix_{c}") for c in cols])
    j = join_null_safe(df, fixes, list(keys), "left")
    return j.select(*[F.coalesce(F.col(f"_fix_{c}"), F.col(c)).alias(c) if c in cols else F.col(c)
                      for c in df.columns])


def count_encode(df: DataFrame, key: str | Column, name: str) -> DataFrame:
    """Number of rows sharing the key (a column or an expression such as a month key), per row."""
    k = F.col(key) if isinstance(key, str) else key
    with_key = df.withColumn("_ck", k)
    counts = with_key.groupBy("_ck").agg(F.count(F.lit(1)).alias(name))
    return join_null_safe(with_key, counts, ["_ck"], "left").drop("_ck")


def occurrence_number(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                      name: str = "occurrence") -> DataFrame:
    """1-based count of the times the entity (``keys``) has appeared up to this row."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def running_total(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], col: str,
                  name: str | None = None) -> DataFrame:
    """Cumulative sum of ``col`` per entity in ``order``; NULL on rows where ``col`` is NULL."""
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name or f"{col}_cumsum", F.when(F.col(col).isNotNull(), F.sum(col).over(w)))


def select_by_role(df: DataFrame, dtype: str | None = None, prefix: str | None = None,
                   contains: str | None = None, exclude: Sequence[str] = ()) -> list[str]:
    """Column names matching a type (``simpleString``, e.g. ``int``), a prefix and a substring.

    Reads the schema only; every given condition must hold and ``exclude`` names are left out.
    """
    out = []
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        if dtype is not None and f.dataType.simpleString() != dtype:
            continue
        if prefix is not None and not f.name.startswith(prefix):
            continue
        if contains is not None and contains not in f.name:
            continue
        out.append(f.name)
    return out


def frequency_table(df: DataFrame, keys: Sequence[str], share: bool = True) -> DataFrame:
    """Rows per combination of ``keys`` (NULL is a value), with the share of all rows if asked."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))
    if not share:
        return counts
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    return counts.join(F.broadcast(total), how="inner") \
        .withColumn("share", F.col("count") / F.col("_total")).drop("_total")


def flag_group_max(df: DataFrame, keys: Sequence[str], col: str, name: str | None = None) -> DataFrame:
    """Mark the rows holding the largest ``col`` of their group (ties all marked; NULL never)."""
    top = F.max(col).over(Window.partitionBy(*keys))
    return df.withColumn(name or f"is_max_{col}", F.coalesce(F.col(col) == top, F.lit(False)))


def top_k_breakdown(df: DataFrame, entity: str, by: str, measure: str, k: int) -> DataFrame:
    """Totals of ``measure`` per (entity, by) for the k entities with the largest overall total.

    Entity totals are aggregated first; the top k (ties by entity) are a bounded take-ordered set
    that filters the rows through a semi join before the second aggregation.
    """
    totals = df.filter(F.col(entity).isNotNull()).groupBy(entity).agg(F.sum(measure).alias("_total"))
    top = totals.orderBy(F.desc_nulls_last("_total"), F.col(entity)).limit(k).select(entity)
    kept = df.join(F.broadcast(top), entity, "left_semi")
    return kept.groupBy(entity, by).agg(F.sum(measure).alias(measure))
