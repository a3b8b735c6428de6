"""Features prepared by the role of their column, learned from one table and applied to another."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RoleFeatures:
    """Scales of numeric columns and levels of categorical ones.

    What is learned is one row of two numbers per numeric column and the levels of every category, which
    is also the width of the result.
    """

    scales: dict[str, tuple[float, float]]
    levels: dict[str, list[float]]
    binary: list[str]

    @classmethod
    def fit(cls, rows: DataFrame, numeric: Sequence[str], categorical: Sequence[str], binary: Sequence[str]) -> RoleFeatures:
        """Learn from ``rows`` in one aggregation; a constant numeric column has scale 1."""
        found = rows.agg(
            *[F.struct(F.avg(c).alias("mean"), F.stddev_pop(c).alias("std"), (F.min(c) < F.max(c)).alias("varies")).alias(c) for c in numeric],
            *[F.sort_array(F.collect_set(F.col(c).cast("double"))).alias(c) for c in categorical]).first()
        return cls({c: (found[c]["mean"] or 0.0, found[c]["std"] if found[c]["varies"] else 1.0) for c in numeric},
                   {c: found[c] for c in categorical}, list(binary))

    def vector(self) -> Column:
        """Standardised numbers, then a 0/1 entry per level, then binary columns as they are.

        A missing number counts as the mean, a missing or unknown level gives only zeros, and a missing
        binary value is 0.
        """
        def entries(column: str, levels: list[float]) -> Column:
            return F.transform(F.array(*map(F.lit, levels)).cast("array<double>"),
                               lambda level: F.coalesce(F.col(column) == level, F.lit(False)).cast("double"))

        numbers = [F.coalesce((F.col(c) - mean) / std, F.lit(0.0)) for c, (mean, std) in self.scales.items()]
        flags = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in self.binary]
        return F.concat(F.array(*numbers).cast("array<double>"), *[entries(c, levels) for c, levels in self.levels.items()],
                        F.array(*flags).cast("array<double>"))
