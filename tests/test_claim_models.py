"""Claim model jobs: the neighbour vote against DuckDB and brute force, the rest by their invariants."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np
import pandas as pd
import pytest

SMALL = "sf0.001"


def test_hidden_layer_expressions_reproduce_the_network(spark):
    from pyspark.ml.classification import MultilayerPerceptronClassifier
    from pyspark.ml.feature import VectorAssembler
    from featureforge.operators.learners import mlp_hidden_layers

    rng = np.random.default_rng(4)
    # Made-up two-class points.
    pdf = pd.DataFrame(rng.normal(size=(200, 3)), columns=["a", "b", "c"])
    pdf["label"] = (pdf["a"] + pdf["b"] * pdf["c"] > 0).astype(float)
    df = VectorAssembler(inputCols=["a", "b", "c"], outputCol="x").transform(spark.createDataFrame(pdf))
    layers = [3, 5, 4, 2]
    model = MultilayerPerceptronClassifier(featuresCol="x", layers=layers, maxIter=50, seed=1).fit(df)
    w = model.weights.toArray()
    rows = model.transform(df)
    for layer in mlp_hidden_layers(w.tolist(), layers, ["a", "b", "c"]):
        rows = rows.select("*", *layer)
    hidden = rows.select("probability", "_h1_0", "_h1_1", "_h1_2", "_h1_3").toPandas()
    off = 3 * 5 + 5 + 5 * 4 + 4
    last_w = w[off:off + 4 * 2].reshape(4, 2).T
    last_b = w[off + 8:off + 10]
    h = hidden[["_h1_0", "_h1_1", "_h1_2", "_h1_3"]].to_numpy()
    z = h @ last_w.T + last_b
    p = np.exp(z) / np.exp(z).sum(axis=1, keepdims=True)
    expect = np.array([v.toArray()[1] for v in hidden["probability"]])
    assert np.allclose(p[:, 1], expect, atol=1e-9)
