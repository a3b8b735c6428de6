"""Emergency-call jobs against DuckDB statements; the streaming jobs across restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_frames_match, data_dir, duck, odd_dir
from featureforge.sources.tables import read_table
from featureforge.streaming import calls as S


def _landing_parts(spark, folder: str, landing: str) -> list[str]:
    """Write the call table as three files in arrival order, the last one holding late rows again."""
    raw = read_table(spark, folder, "dispatch_calls")
    t = raw.select(F.percentile_approx(F.unix_micros("received_at"), [0.4, 0.8]).alias("q")).first()["q"]
    ts = F.unix_micros("received_at")
    parts = [raw.filter(ts <= t[0]), raw.filter((ts > t[0]) & (ts <= t[1])),
             raw.filter(ts > t[1]).unionByName(raw.filter(ts <= t[0]).limit(50))]
    paths = []
    for i, part in enumerate(parts):
        staged = os.path.join(landing + "-staging", f"part{i}")
        part.coalesce(1).write.mode("overwrite").parquet(staged)
        paths.append(staged)
    return paths


def _publish(staged: str, landing: str, i: int) -> None:
    os.makedirs(landing, exist_ok=True)
    for f in os.listdir(staged):
        if f.endswith(".parquet"):
            os.link(os.path.join(staged, f), os.path.join(landing, f"calls-{i}.parquet"))


def test_ingest_survives_restarts(spark):
    folder = data_dir()
    work = tempfile.mkdtemp(prefix="ff-calls-")
    landing = os.path.join(work, "landing")
    parts = _landing_parts(spark, folder, landing)
    table, quarantine, ckpt = (os.path.join(work, n) for n in ("calls", "quarantine", "checkpoint"))
    for i, staged in enumerate(parts):
        _publish(staged, landing, i)
        # Each start is a fresh query on the same checkpoint: a restart after the previous run.
        S.start_call_ingest(spark, landing, table, quarantine, ckpt).awaitTermination()
    actual = S.read_call_table(spark, table).toPandas()
    expected = duck(folder).sql(S.INGEST_CALL_STREAM_SQL).df()
    assert_frames_match(actual, expected)
    bad = S.read_quarantine(spark, quarantine)
    assert bad.filter(S.valid_coordinates()).count() == 0
    assert_frames_match(bad.drop("batch").toPandas(), duck(folder).sql(S.CALL_QUARANTINE_SQL).df())


def test_hourly_counts_survive_restarts(spark):
    folder = data_dir()
    work = tempfile.mkdtemp(prefix="ff-hourly-")
    landing = os.path.join(work, "landing")
    parts = _landing_parts(spark, folder, landing)
    updates, ckpt = os.path.join(work, "updates"), os.path.join(work, "checkpoint")
    for i, staged in enumerate(parts):
        _publish(staged, landing, i)
        S.start_hourly_call_counts(spark, landing, updates, ckpt).awaitTermination()
    actual = S.read_hourly_call_counts(spark, updates).toPandas()
    expected = duck(folder).sql(S.HOURLY_CALL_COUNTS_STREAM_SQL).df()
    assert_frames_match(actual, expected)


@pytest.mark.parametrize("where", ["regular", "odd"])
def test_quarantine_holds_the_rejected_calls(spark, where):
    folder = data_dir() if where == "regular" else odd_dir()
    if folder is None:
        pytest.skip("no odd tables next to the test data")
    out = S.run_call_quarantine(spark, folder)
    assert out.filter(F.col("batch").isNull() | (F.col("batch") < 0)).count() == 0
    assert_frames_match(out.drop("batch").toPandas(), duck(folder).sql(S.CALL_QUARANTINE_SQL).df())
