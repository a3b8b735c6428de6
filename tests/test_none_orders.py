"""Orders that repeat nothing: the exact columns against SQL, the model against the plain estimate."""

from __future__ import annotations

import pytest

from conftest import assert_frames_match, data_dir, duck
from featureforge.operators import metrics as M
from featureforge.plans.none_orders import NONE_ORDERS_SQL, run_none_order_model


def test_none_orders(spark):
    rows = run_none_order_model(spark, data_dir(), trees=30).cache()
    found = rows.toPandas()
    assert_frames_match(found.drop(columns="probability"), duck(data_dir()).sql(NONE_ORDERS_SQL).df())
    assert found["probability"].between(0, 1).all()
    train = rows.filter("eval_set = 'train'")
    model, plain = (M.log_loss(train, [], "is_none", p).first()["log_loss"] for p in ("probability", "product_estimate"))
    share = found["is_none"].mean()
    assert model < plain
    assert found.loc[found["eval_set"] == "test", "probability"].mean() == pytest.approx(share, abs=0.15)
