"""Housing model jobs, checked by their invariants on the smallest and the odd tables."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from conftest import odd_dir
from featureforge.plans import housing_models as HM


def _folder(scale: str = "sf0.001") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def test_lasso_keeps_exactly_the_nonzero_coefficients(spark):
    out = HM.run_lasso_feature_selection(spark, _folder()).toPandas()
    assert sorted(out["feature"]) == sorted(HM.FEATURES)
    assert list(out["kept"]) == list(out["coefficient"] != 0)


def test_cv_has_five_contiguous_folds_and_a_summary(spark):
    out = HM.run_house_price_cv(spark, _folder()).toPandas().set_index("fold")
    assert sorted(out.index) == [-1, 0, 1, 2, 3, 4]
    sizes = [int(out.loc[k, "rows"]) for k in range(5)]
    assert max(sizes) - min(sizes) <= 1 and sizes == sorted(sizes, reverse=True)
    assert out.loc[-1, "rows"] == sum(sizes)
    assert math.isclose(out.loc[-1, "rmsle"], np.mean([out.loc[k, "rmsle"] for k in range(5)]))
    assert math.isclose(out.loc[-1, "std"], np.std([out.loc[k, "rmsle"] for k in range(5)], ddof=1))


@pytest.mark.parametrize("where", ["small", "odd"])
def test_model_based_impute_fills_missing_and_keeps_present(spark, where):
    folder = _folder() if where == "small" else odd_dir()
    if folder is None:
        pytest.skip("no odd tables next to the test data")
    out = HM.run_model_based_impute(spark, folder).toPandas().set_index("id").sort_index()
    raw = pd.read_parquet(os.path.join(folder, "dwellings.parquet")).drop_duplicates("id").set_index("id")
    raw = raw.loc[out.index]
    for c in HM.IMPUTE_ORDER:
        present = raw[c].notna()
        assert np.allclose(out.loc[present, c], raw.loc[present, c].astype(float))
        assert out[c].notna().all()
        filled = out.loc[~present, c]
        if c in HM.WHOLE_NUMBER_COLS:
            assert (filled == filled.round()).all()
        if c == "state":
            assert filled.between(1, 4).all()


def test_prediction_covers_every_unsold_dwelling(spark):
    folder = _folder("sf0.01")
    out = HM.run_house_price_prediction(spark, folder, rounds=10).toPandas()
    raw = pd.read_parquet(os.path.join(folder, "dwellings.parquet"))
    assert sorted(out["id"]) == sorted(raw.loc[raw["price_doc"].isna(), "id"])
    assert (out["price_doc"] > 0).all() and np.isfinite(out["price_doc"]).all()


def test_prediction_starts_few_jobs_however_many_trees_it_grows(spark):
    def last_job() -> int:
        return max(spark.sparkContext.statusTracker().getJobIdsForGroup(None), default=0)

    spark.range(1).rdd.count()
    before = last_job()
    HM.run_house_price_prediction(spark, _folder(), rounds=60)
    spark.range(1).rdd.count()
    assert last_job() - before < 150
