"""Column expressions shared by the operators.

All helpers return ``Column`` objects built from Spark's built-in functions, so they stay inside
whole-stage code generation and behave the same under ANSI mode (no division-by-zero errors).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(num: str | Column, den: str | Column) -> Column:
    """num / den as double; NULL when den is 0 or NULL (never infinity)."""
    n = col_(num).cast("double")
    d = col_(den).cast("double")
    return F.when(d != 0, n / d)


def finite_or_null(c: str | Column) -> Column:
    """NaN and ±infinity become NULL."""
    x = col_(c).cast("double")
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def hash_unit(seed: int | str, *cols: str | Column) -> Column:
    """Portable pseudo-random number in [0, 1) from ``md5('<seed>:<key>')``.

    The first 8 hex digits of the digest divided by 2^32. It depends only on the seed and the
    key, never on partitioning or task order, and DuckDB can reproduce it.
    """
    key = F.concat_ws(":", F.lit(str(seed)), *[col_(c).cast("string") for c in cols])
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def hash_bucket(seed: int | str, k: int, *cols: str | Column) -> Column:
    """Bucket 0..k-1 from :func:`hash_unit`."""
    return F.floor(hash_unit(seed, *cols) * k).cast("int")


def round_half_up(c: str | Column, digits: int = 0) -> Column:
    return F.round(col_(c), digits)


def space_joined_ids(ids: Column) -> Column:
    """Array of numeric ids -> ascending decimal text joined by single spaces."""
    return F.array_join(F.transform(F.array_sort(ids), lambda x: x.cast("string")), " ")


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row aggregate (totals, fitted statistics) to every row.

    The right side is a global aggregate, so it is exactly one row and is broadcast.
    """
    return df.join(F.broadcast(one_row), how="inner")


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL matches NULL (a NULL group is still a group); keys kept once."""
    renamed = right.select(*[F.col(k).alias(f"_ff_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_ff_r_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_ff_r_{k}" for k in keys])
