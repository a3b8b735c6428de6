"""Prepared, condensed and sparse claim features."""

from __future__ import annotations

import os

import numpy as np
import pytest
from conftest import compare_with_sql, data_dir, duck, odd_dir

from featureforge.plans import claim_features as C


@pytest.mark.parametrize("folder", [data_dir(), odd_dir()], ids=["regular", "odd"])
def test_tables_match_sql(spark, folder):
    if folder is None:
        pytest.skip("no table with odd rows")
    compare_with_sql(spark, C.run_claim_sparse_features, C.CLAIM_SPARSE_FEATURES_SQL, folder)
    found = dict(C.run_claim_role_features(spark, folder).collect())
    expected = dict(duck(folder).sql(C.CLAIM_ROLE_FEATURES_SQL).fetchall())
    assert found.keys() == expected.keys()
    assert np.allclose([found[i] for i in found], [expected[i] for i in found], rtol=1e-9)


def test_missing_and_unknown_values_of_roles(spark):
    rows = spark.createDataFrame([(1.0, 5, 1, 3.0), (3.0, 7, 0, 3.0)], "n double, c int, b int, same double")
    roles = C.RoleFeatures.fit(rows, ["n", "same"], ["c"], ["b"])
    new = spark.createDataFrame([(5.0, 7, 1, 4.0), (None, 6, None, None), (2.0, None, 0, 3.0)], rows.schema)
    assert [r[0] for r in new.select(roles.vector()).collect()] == [[3.0, 1.0, 0.0, 1.0, 1.0], [0.0] * 5, [0.0] * 5]


def test_dropped_features_are_missing_in_the_written_table(spark):
    def written() -> set[str]:
        root = f"{spark.sparkContext.getCheckpointDir().removeprefix('file:')}/featureforge/claim_sparse_features"
        return {os.path.join(root, f) for f in os.listdir(root)} if os.path.isdir(root) else set()

    before = written()
    report = C.run_claim_sparse_features(spark, data_dir("sf0.001")).collect()
    (new,) = written() - before
    table, policies = spark.read.parquet(f"{new}/policies"), spark.read.parquet(f"{data_dir('sf0.001')}/policies.parquet")
    dropped = {r["feature"] for r in report if r["dropped"]}
    assert set(table.columns) == set(policies.columns) - dropped and table.exceptAll(policies.drop(*dropped)).count() == 0
    assert table.count() == policies.count()
    shares = C.missing_shares(policies, limit=0.0, protected=["ps_car_03_cat"]).collect()
    assert {r["feature"] for r in shares if not r["dropped"]} == {"ps_car_03_cat"}


def test_projection_is_one_matrix(spark):
    found = dict(C.run_claim_sparse_projection(spark, data_dir()).collect())
    policies = spark.read.parquet(f"{data_dir()}/policies.parquet").toPandas()
    matrix = C.sparse_projection_matrix(33, 12, C.PROJECTION_SEED)
    expected = policies[C.CLAIM_FEATURE_NAMES].to_numpy(float) @ matrix
    assert np.allclose([found[i] for i in policies["id"]], expected)
    large = C.sparse_projection_matrix(900, 200, 5)
    assert abs((large != 0).mean() - 1 / 30) < 0.002 and abs(large.mean()) < 1e-3 and np.isclose(large.var(), 1 / 200, rtol=0.05)
