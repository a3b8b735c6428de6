"""Compared price models, checked by what must hold for any model."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from conftest import data_dir

from featureforge.plans import housing_comparisons as H


@pytest.fixture(scope="module")
def sales() -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir('sf0.001')}/dwellings.parquet")


def test_target_forms_measure_all_later_sales(spark, sales):
    found = H.run_house_price_target_forms(spark, data_dir("sf0.001"), rounds=3).toPandas().set_index("form")
    labelled = sales["price_doc"].notna().sum()
    assert set(found.index) == {"price", "log", "root", "gap"} and (found["rows"] == labelled - int(0.8 * labelled)).all()
    assert (found["mae"] <= found["rmse"]).all() and (found["mean_error"].abs() <= found["rmse"]).all()
    # Every form tells prices apart better than their own spread does.
    assert (found["rmsle"] < 1).all()


def test_unit_prices_come_from_training_sales(spark):
    rows = [(1, "a", 50.0, 100.0, "train"), (2, "a", None, 300.0, "train"), (3, "a", 10.0, 9e9, "valid"), (4, "b", None, 9e9, "valid")]
    table = spark.createDataFrame(rows, "id int, sub_area string, full_sq double, price_doc double, split string")
    found = {r["id"]: (r["size"], r["base"]) for r in H.with_unit_prices(table).collect()}
    assert found == {1: (50.0, 4.0), 2: (50.0, 4.0), 3: (10.0, 4.0), 4: (50.0, 4.0)}


def test_subsets_of_a_ranking(spark):
    scores = {"a": 90, "b": 30, "c": 79, "d": 29, "e": 0, "f": 30}
    found = {r["subset"]: (r["features"], r["scores"]) for r in H.ranked_subsets(spark, scores).collect()}
    order = ["a", "c", "b", "f", "d", "e"]
    assert found["all"] == found["top_30"] == (order, [scores[f] for f in order])
    assert [found[s][0] for s in ("mean", "share_80", "tier_1", "tier_2", "tier_3")] == [["a", "c"], ["a", "c", "b"], ["a"], ["c", "b", "f"], ["d", "e"]]


def test_feature_subsets_are_refitted(spark):
    found = {r["subset"]: r for r in H.run_house_price_feature_subsets(spark, data_dir("sf0.001"), rounds=3).collect()}
    assert len(found) == 7 and found["all"]["features"] == [f for t in (1, 2, 3) for f in found[f"tier_{t}"]["features"]]
    assert found["all"]["scores"] == sorted(found["all"]["scores"], reverse=True) and 0 < sum(found["all"]["scores"]) <= 3 * 31
    assert all((r["rmsle"] is None) == (not r["features"]) for r in found.values())


def test_stacked_prices_of_unsold_dwellings(spark, sales):
    found = H.run_stacked_house_price(spark, data_dir("sf0.001"), rounds=3).toPandas()
    assert sorted(found["id"]) == sorted(sales.loc[sales["price_doc"].isna(), "id"])
    assert np.isfinite(found).all(axis=None) and (found > 0).all(axis=None)
    assert np.allclose(found["price_doc"], 0.75 * found["boosted"] + 0.25 * found["chained"])
