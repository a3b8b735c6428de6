"""Claim features made ready for models: prepared by role, condensed, or without the sparse ones.

``run_*`` functions take a session and the table folder; ``*_SQL`` constants state the same
results in DuckDB SQL for the test suite. In the table the value -1 means missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureforge.operators.preparation import RoleFeatures
from featureforge.operators.projections import sparse_projection, sparse_projection_matrix
from featureforge.session import run_path
from featureforge.sources.tables import CLAIM_FEATURE_NAMES, read_table

CATEGORICAL = [c for c in CLAIM_FEATURE_NAMES if c.endswith("_cat")]
BINARY = [c for c in CLAIM_FEATURE_NAMES if c.endswith("_bin")]
NUMERIC = [c for c in CLAIM_FEATURE_NAMES if c not in {*CATEGORICAL, *BINARY}]
COMPONENTS = 12
PROJECTION_SEED = 11
SPARSE_SHARE = 0.5
MISSING = -1


def run_claim_role_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature list per policy for a network; scales and levels come from labelled policies only."""
    policies = read_table(spark, data_dir, "policies")
    roles = RoleFeatures.fit(policies.filter(F.col("target").isNotNull()), NUMERIC, CATEGORICAL, BINARY)
    return policies.select("id", roles.vector().alias("features"))


CLAIM_ROLE_FEATURES_SQL = f"""
WITH fitted AS (
    SELECT {", ".join(f"avg({c}) AS {c}_mean, CASE WHEN min({c}) = max({c}) THEN 1 ELSE stddev_pop({c}) END AS {c}_std" for c in NUMERIC)},
           {", ".join(f"list_sort(list(DISTINCT {c})) AS {c}_levels" for c in CATEGORICAL)}
    FROM policies WHERE target IS NOT NULL
)
SELECT id, list_concat([{", ".join(f"({c} - {c}_mean) / {c}_std" for c in NUMERIC)}]::DOUBLE[],
           {", ".join(f"list_transform({c}_levels, lambda v: (v = {c})::INT::DOUBLE)" for c in CATEGORICAL)},
           [{", ".join(BINARY)}]::DOUBLE[]) AS features
FROM policies, fitted
"""


def run_claim_sparse_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve sparse random projections of the raw features of every policy, from a matrix fixed by a seed."""
    matrix = sparse_projection_matrix(len(CLAIM_FEATURE_NAMES), COMPONENTS, PROJECTION_SEED)
    return read_table(spark, data_dir, "policies").select("id", sparse_projection(CLAIM_FEATURE_NAMES, matrix).alias("projection"))


def missing_shares(policies: DataFrame, limit: float = SPARSE_SHARE, protected: Sequence[str] = ()) -> DataFrame:
    """Missing policies per feature, and whether the feature is dropped: from a share of ``limit`` on, unless protected."""
    counted = policies.agg(F.count(F.lit(1)).alias("policies"), *[
        F.count_if((F.col(c) == MISSING) | F.isnan(F.col(c).cast("double")) | F.col(c).isNull()).alias(c) for c in CLAIM_FEATURE_NAMES])
    fraction = F.col("missing") / F.col("policies")
    return counted.unpivot("policies", CLAIM_FEATURE_NAMES, "feature", "missing").select(
        "feature", "missing", fraction.alias("fraction"),
        (F.coalesce(fraction >= limit, F.lit(False)) & ~F.col("feature").isin(list(protected))).alias("dropped"))


def run_claim_sparse_features(spark: SparkSession, data_dir: str, protected: Sequence[str] = ()) -> DataFrame:
    """The missing share of every feature; policies without the dropped ones go to ``<work>/claim_sparse_features/<run>/policies``."""
    policies = read_table(spark, data_dir, "policies")
    base = run_path(spark, "claim_sparse_features")
    missing_shares(policies, protected=protected).write.parquet(f"{base}/features")
    report = spark.read.parquet(f"{base}/features")
    # One row per feature.
    dropped = [r["feature"] for r in report.filter("dropped").collect()]
    policies.drop(*dropped).write.parquet(f"{base}/policies")
    return report


CLAIM_SPARSE_FEATURES_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS feature, count(*) FILTER ({c} = {MISSING} OR isnan({c}::DOUBLE)) AS missing,
               count(*) FILTER ({c} = {MISSING} OR isnan({c}::DOUBLE)) / count(*) AS fraction,
               count(*) FILTER ({c} = {MISSING} OR isnan({c}::DOUBLE)) / count(*) >= {SPARSE_SHARE} AS dropped FROM policies"""
    for c in CLAIM_FEATURE_NAMES)
