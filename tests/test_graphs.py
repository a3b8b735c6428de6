"""Influence and communities of the mention network against direct solutions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from featureforge.operators.graphs import connected_groups, influence


def solved(edges: list[tuple[str, str, int]]) -> dict[str, float]:
    """The influences as the solution of their linear equations."""
    names = sorted({n for e in edges for n in e[:2]})
    at, n = {name: i for i, name in enumerate(names)}, len(names)
    flow = np.zeros((n, n))
    for src, dst, weight in edges:
        flow[at[dst], at[src]] += weight
    out = flow.sum(axis=0)
    flow = np.where(out > 0, flow / np.where(out > 0, out, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * flow, np.full(n, 0.15 / n))))


def roots(pairs: list[tuple[str, str]]) -> dict[str, str]:
    found = {n: n for p in pairs for n in p}
    for _ in found:
        for a, b in pairs:
            found[a] = found[b] = min(found[a], found[b])
    return found


def test_chain_ring_and_accounts_without_edges_out(spark):
    edges = [(f"n{i}", f"n{i + 1}", 1 + i % 3) for i in range(12)] + [("x", "y", 5), ("y", "x", 1), ("y", "n3", 2)]
    found = {r["account"]: r["influence"] for r in influence(spark.createDataFrame(edges, "src string, dst string, weight long")).collect()}
    assert found == pytest.approx(solved(edges), rel=1e-3)


def test_long_path_forms_one_group(spark):
    names = [f"{i * 37 % 101:03}" for i in range(101)]
    pairs = [*zip(names, names[1:]), ("é", "z"), ("solo", "solo")]
    found = {r["node"]: r["root"] for r in connected_groups(spark.createDataFrame(pairs, "a string, b string")).collect()}
    assert found == {**{n: "000" for n in names}, "é": "z", "z": "z"}


def test_no_edges(spark):
    assert influence(spark.createDataFrame([], "src string, dst string, weight long")).collect() == []
    assert connected_groups(spark.createDataFrame([], "a string, b string")).collect() == []


def test_classifiers_still_score_after_graph_jobs(spark):
    influence(spark.createDataFrame([("a", "b", 1), ("b", "a", 2)], "src string, dst string, weight int")).collect()
    connected_groups(spark.createDataFrame([("a", "b"), ("b", "c")], "a string, b string")).collect()
    rows = spark.createDataFrame([(Vectors.dense(float(i)), float(i > 4)) for i in range(10)], ["x", "label"])
    scored = LogisticRegression(featuresCol="x", labelCol="label", regParam=0.1).fit(rows).transform(rows)
    assert [r["prediction"] for r in scored.collect()] == [r["label"] for r in rows.collect()]
