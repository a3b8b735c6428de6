"""Discriminant analysis and boosted stumps on rows the tests generate, against NumPy answers."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _three_class_rows(seed: int = 5, n: int = 300) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    centres = np.array([[0.0, 0.0, 1.0], [2.0, 1.0, 0.0], [0.0, 3.0, -1.0]])
    labels = rng.integers(0, 3, size=n)
    x = centres[labels] + rng.normal(size=(n, 3)) @ np.array([[1.0, 0.3, 0.0], [0.0, 1.0, 0.2], [0.0, 0.0, 0.7]])
    df = pd.DataFrame(x, columns=["a", "b", "c"])
    df.insert(0, "id", np.arange(n))
    df["label"] = labels
    return df


def test_stacking_pipeline_feeds_each_prediction_forward(spark):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression

    from featureforge.operators.learners import stacking_pipeline

    rng = np.random.default_rng(2)
    # Made-up regression rows.
    x = rng.normal(size=(120, 2))
    pdf = pd.DataFrame({"u": x[:, 0], "v": x[:, 1], "y": 3 * x[:, 0] - x[:, 1] + rng.normal(scale=0.1, size=120)})
    df = spark.createDataFrame(pdf)
    first = LinearRegression(labelCol="y", regParam=0.0)
    pipe = stacking_pipeline([first, DecisionTreeRegressor(labelCol="y", maxDepth=3)], ["u", "v"])
    out = pipe.fit(df).transform(df).toPandas()
    alone = first.copy().setFeaturesCol("x").fit(VectorAssembler(inputCols=["u", "v"], outputCol="x").transform(df))
    ref = alone.transform(VectorAssembler(inputCols=["u", "v"], outputCol="x").transform(df)).toPandas()
    assert np.allclose(out["stage_0"], ref["prediction"], atol=1e-9)
    assert "stage_1" in out.columns and out["stage_1"].notna().all()
    assert list(out["_stage_x1"].iloc[0].toArray()[:2]) == [out["u"].iloc[0], out["v"].iloc[0]]
    assert out["_stage_x1"].iloc[0].toArray()[2] == out["stage_0"].iloc[0]
