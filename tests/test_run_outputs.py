"""Outputs of one run survive later runs, and the newest submission is found through one file."""

from __future__ import annotations

import os

from featureforge.plans import claims
from featureforge.session import replace_text_file


def test_earlier_results_stay_readable(spark):
    folders = [os.path.join(os.environ["TEST_DATA_DIR"], size) for size in ("sf0.001", "sf0.01")]
    first = claims.run_claims_prepare(spark, folders[0])
    rows = first.count()
    second = claims.run_claims_prepare(spark, folders[1])
    assert second.count() > rows == len(first.collect())


def test_newest_submission_is_named_and_older_ones_stay(spark, tmp_path):
    paths = []
    for value in (1, 2):
        paths.append(claims.publish_csv(spark, spark.createDataFrame([(value,)], "id long"), str(tmp_path)))
        assert (tmp_path / "current").read_text() == paths[-1]
    assert [spark.read.csv(p, header=True).first()["id"] for p in paths] == ["1", "2"]


def test_text_file_is_replaced_whole(spark, tmp_path):
    for text in ("a longer first text", "é"):
        replace_text_file(spark, str(tmp_path / "name"), text)
        assert (tmp_path / "name").read_text(encoding="utf-8") == text
