"""Constant columns, single prices, large counts and self-mentions, on rows built for the tests."""

from __future__ import annotations

import datetime
import math

from featureforge.operators.metrics import auc_table
from featureforge.operators.profiling import pairwise_correlations, target_correlation
from featureforge.plans import housing


def test_correlations_of_a_constant_column_are_null(spark):
    df = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, 4.0), (3.0, 5.0, None), (4.0, 5.0, 8.0)], "a double, b double, c double")
    found = {(r["col_a"], r["col_b"]): r["r"] for r in pairwise_correlations(df, ["a", "b", "c"]).collect()}
    assert found["a", "b"] is None and found["b", "c"] is None and math.isclose(found["a", "c"], 1.0)
    assert [(r["feature"], r["r"] is None) for r in target_correlation(df, ["b", "c"], "a").collect()] == [("c", False), ("b", True)]


def test_equal_areas_and_single_prices_give_nulls(spark, tmp_path):
    rows = [(i, datetime.date(2014, 1, 1), 50.0, kind, price) for i, (kind, price) in enumerate(
        [("Investment", 100.0)] * 3 + [("OwnerOccupier", 100.0), ("OwnerOccupier", 300.0)])]
    spark.createDataFrame(rows, "id long, sale_date date, full_sq double, product_type string, price_doc double").write.parquet(
        f"{tmp_path}/dwellings.parquet")
    density = housing.run_price_density_curve(spark, str(tmp_path)).collect()
    assert {r["product_type"]: r["density"] is None for r in density} == {"Investment": True, "OwnerOccupier": False}
    assert [r["estimate"] for r in housing.run_house_price_ols(spark, str(tmp_path)).collect()] == [None, None]


def test_auc_of_one_sided_groups_is_null(spark):
    df = spark.createDataFrame([("a", 1, 0.5), ("a", 0, 0.5), ("a", 0, 0.1), ("b", 1, 0.3)], "g string, y int, p double")
    assert {r["g"]: r["auc"] for r in auc_table(df, ["g"], "y", "p").collect()} == {"a": 0.75, "b": None}
