"""Claim and model-score jobs against their DuckDB statements, on the regular and odd tables."""

from __future__ import annotations

import pytest

from conftest import compare_with_sql, data_dir, odd_dir
from featureforge.plans import claims as C

CASES = [
    (C.run_claims_prepare, C.CLAIMS_PREPARE_SQL),
    (C.run_claim_rate_by_category, C.CLAIM_RATE_BY_CATEGORY_SQL),
    (C.run_smoothed_target_encoding, C.SMOOTHED_TARGET_ENCODING_SQL),
    (C.run_fold_target_encoding, C.FOLD_TARGET_ENCODING_SQL),
    (C.run_claim_kfold, C.CLAIM_KFOLD_SQL),
    (C.run_claim_stratified_split, C.CLAIM_STRATIFIED_SPLIT_SQL),
    (C.run_claim_undersample, C.CLAIM_UNDERSAMPLE_SQL),
    (C.run_claim_zero_rate_drift, C.CLAIM_ZERO_RATE_DRIFT_SQL),
    (C.run_claim_category_crosses, C.CLAIM_CATEGORY_CROSSES_SQL),
    (C.run_claim_low_variance_features, C.CLAIM_LOW_VARIANCE_FEATURES_SQL),
    (C.run_align_model_scores, C.ALIGN_MODEL_SCORES_SQL),
    (C.run_model_gini, C.MODEL_GINI_SQL),
    (C.run_model_log_loss, C.MODEL_LOG_LOSS_SQL),
    (C.run_model_roc_curve, C.MODEL_ROC_CURVE_SQL),
    (C.run_blend_model_scores, C.BLEND_MODEL_SCORES_SQL),
    (C.run_blend_weight_search, C.BLEND_WEIGHT_SEARCH_SQL),
    (C.run_model_confusion, C.MODEL_CONFUSION_SQL),
    (C.run_best_model_counts, C.BEST_MODEL_COUNTS_SQL),
    (C.run_compare_two_models, C.COMPARE_TWO_MODELS_SQL),
    (C.run_model_majority_vote, C.MODEL_MAJORITY_VOTE_SQL),
    (C.run_write_blend_submission, C.WRITE_BLEND_SUBMISSION_SQL),
]


@pytest.mark.parametrize("func,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, func, sql):
    compare_with_sql(spark, func, sql, data_dir())


@pytest.mark.parametrize("func,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql_on_odd_tables(spark, func, sql):
    folder = odd_dir()
    if folder is None:
        pytest.skip("no odd tables next to the test data")
    compare_with_sql(spark, func, sql, folder)


def test_undersample_share_is_near_a_tenth(spark):
    from pyspark.sql import functions as F

    out = C.run_claim_undersample(spark, data_dir())
    pol = spark.read.parquet(f"{data_dir()}/policies.parquet").filter(F.col("target") == 0)
    n0 = pol.count()
    kept = out.filter(F.col("target") == 0).count()
    assert abs(kept / n0 - 0.1) <= 3 * (0.09 / n0) ** 0.5 + 0.005


def test_stratified_split_is_exact_per_class(spark):
    out = C.run_claim_stratified_split(spark, data_dir()).toPandas()
    for _, part in out.groupby("target"):
        c = len(part)
        assert (part["split"] == "train").sum() == (8 * c * 10 + 50) // 100
