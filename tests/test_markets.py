"""Market directions from posts: labels by a plain loop, and results that don't depend on order or case."""

from __future__ import annotations

import math

import pandas as pd
from conftest import data_dir
from pyspark.sql import functions as F

from featureforge.plans import markets


def test_days_and_labels(spark):
    found = markets.run_market_direction_from_posts(spark, data_dir()).toPandas().set_index("day")
    posts = pd.read_parquet(f"{data_dir()}/social_posts.parquet").drop_duplicates("post_id")
    per_day = posts.groupby(posts["time"].dt.date).size()
    expected, before = {}, None
    for row in pd.read_parquet(f"{data_dir()}/macro_daily.parquet").sort_values("day").itertuples():
        if not math.isnan(row.oil_urals):
            if before is not None and row.day in per_day.index:
                expected[row.day] = (per_day[row.day], int(row.oil_urals >= before))
            before = row.oil_urals
    assert {day: (r["posts"], r["label"]) for day, r in found.iterrows()} == expected and len(expected) > 100
    assert found["probability"].between(0, 1).all() and 0.7 < (found["split"] == "train").mean() < 0.9
    train = found[found["split"] == "train"]
    assert train.loc[train["label"] == 1, "probability"].mean() > train.loc[train["label"] == 0, "probability"].mean()


def test_case_and_order_change_nothing(spark, tmp_path):
    spark.read.parquet(f"{data_dir('sf0.001')}/macro_daily.parquet").write.parquet(str(tmp_path / "macro_daily.parquet"))
    posts = spark.read.parquet(f"{data_dir('sf0.001')}/social_posts.parquet")
    posts.withColumn("tweets", F.translate("tweets", "abcdefghijklm", "ABCDEFGHIJKLM")).orderBy(F.desc("post_id")).write.parquet(
        str(tmp_path / "social_posts.parquet"))
    one, other = ({r["day"]: r["probability"] for r in markets.run_market_direction_from_posts(spark, folder).collect()}
                  for folder in (data_dir("sf0.001"), str(tmp_path)))
    assert one.keys() == other.keys() and all(math.isclose(one[d], other[d], abs_tol=1e-6) for d in one)
