"""Trailing-window statistics over ordered series (mean, sample std, least-squares slope)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rolling_stats(series: DataFrame, order: str, value: str, spans: Sequence[int],
                  partition: Sequence[str] = ()) -> DataFrame:
    """Per row: mean_n, std_n and slope_n over the last n rows including the current one.

    The slope is the least-squares slope of the min-max-scaled value (scaled over the whole
    series of each partition) on the row position; values stay NULL until n rows exist.
    ``series`` is an aggregated table (one row per period); without ``partition`` the window
    runs over that whole aggregate, which must therefore be bounded (e.g. one row per day).
    """
    p = list(partition)
    whole = Window.partitionBy(*p)
    w = Window.partitionBy(*p).orderBy(order)
    out = series.withColumn("_ff_pos", F.row_number().over(w).cast("double"))
    lo, hi = F.min(value).over(whole), F.max(value).over(whole)
    out = out.withColumn("_ff_scaled", F.when(hi > lo, (F.col(value) - lo) / (hi - lo)))
    cols = []
    for n in spans:
        frame = w.rowsBetween(-(n - 1), 0)
        full = F.count(F.lit(1)).over(frame) == n
        cols += [
            F.when(full, F.avg(value).over(frame)).alias(f"mean_{n}"),
            F.when(full, F.stddev_samp(value).over(frame)).alias(f"std_{n}"),
            F.when(full, F.regr_slope("_ff_scaled", "_ff_pos").over(frame)).alias(f"slope_{n}"),
        ]
    return out.select(*series.columns, *cols)
