"""Grocery model jobs: chosen products are candidates, embeddings and components cover the catalogue."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd

from featureforge.operators.projections import sparse_components


def _folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_components_over_many_terms_match_a_dense_decomposition(spark):
    rng = np.random.default_rng(4)
    dense = (rng.normal(size=(150, 3)) * [9, 6, 4]) @ rng.normal(size=(3, 700)) + rng.normal(size=(150, 700)) * 0.1 + 1
    dense[rng.random(dense.shape) < 0.05] = 0
    dense[7] = 0
    cells = [(int(r), f"t{c}", float(dense[r, c])) for r, c in zip(*np.nonzero(dense))]
    out = sparse_components(spark.range(150).withColumnRenamed("id", "row"),
                            spark.createDataFrame(cells, "row long, term string, weight double"), 3).toPandas().sort_values("row")
    found = np.array(out["components"].tolist())
    left, size, _ = np.linalg.svd(dense - dense.mean(axis=0), full_matrices=False)
    expected = left[:, :3] * size[:3]
    assert np.allclose(np.abs(found), np.abs(expected), atol=1e-3 * size[0])
