"""Housing jobs against their DuckDB statements, on the regular and the odd test tables."""

from __future__ import annotations

import pytest

from conftest import compare_with_sql, data_dir, odd_dir
from featureforge.plans import housing as H

CASES = [
    (H.run_housing_clean, H.HOUSING_CLEAN_SQL),
    (H.run_housing_part_whole_repair, H.HOUSING_PART_WHOLE_REPAIR_SQL),
    (H.run_housing_calendar_counts, H.HOUSING_CALENDAR_COUNTS_SQL),
    (H.run_housing_macro_by_day, H.HOUSING_MACRO_BY_DAY_SQL),
    (H.run_housing_macro_by_quarter, H.HOUSING_MACRO_BY_QUARTER_SQL),
    (H.run_district_month_price, H.DISTRICT_MONTH_PRICE_SQL),
    (H.run_build_year_consensus_impute, H.BUILD_YEAR_CONSENSUS_IMPUTE_SQL),
    (H.run_life_area_ratio_impute, H.LIFE_AREA_RATIO_IMPUTE_SQL),
    (H.run_housing_missing_profile, H.HOUSING_MISSING_PROFILE_SQL),
    (H.run_price_by_missingness, H.PRICE_BY_MISSINGNESS_SQL),
    (H.run_housing_scale_features, H.HOUSING_SCALE_FEATURES_SQL),
    (H.run_housing_derived_features, H.HOUSING_DERIVED_FEATURES_SQL),
    (H.run_district_target_encoding, H.DISTRICT_TARGET_ENCODING_SQL),
    (H.run_drop_price_extremes, H.DROP_PRICE_EXTREMES_SQL),
    (H.run_housing_time_split, H.HOUSING_TIME_SPLIT_SQL),
    (H.run_house_price_ols, H.HOUSE_PRICE_OLS_SQL),
    (H.run_housing_describe, H.HOUSING_DESCRIBE_SQL),
    (H.run_price_histogram, H.PRICE_HISTOGRAM_SQL),
    (H.run_price_box_summary, H.PRICE_BOX_SUMMARY_SQL),
    (H.run_price_density_curve, H.PRICE_DENSITY_CURVE_SQL),
    (H.run_price_qq_points, H.PRICE_QQ_POINTS_SQL),
    (H.run_housing_correlation_matrix, H.HOUSING_CORRELATION_MATRIX_SQL),
    (H.run_price_correlation_rank, H.PRICE_CORRELATION_RANK_SQL),
    (H.run_collinear_feature_pairs, H.COLLINEAR_FEATURE_PAIRS_SQL),
    (H.run_prune_collinear_features, H.PRUNE_COLLINEAR_FEATURES_SQL),
    (H.run_daily_price_rolling, H.DAILY_PRICE_ROLLING_SQL),
    (H.run_district_sales_with_others, H.DISTRICT_SALES_WITH_OTHERS_SQL),
    (H.run_housing_long_form, H.HOUSING_LONG_FORM_SQL),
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


def test_clean_rule_counts_add_up(spark, tmp_path):
    table, counts = H.write_housing_clean(spark, data_dir(), str(tmp_path / "clean"))
    raw = spark.read.parquet(f"{data_dir()}/dwellings.parquet")
    from pyspark.sql import functions as F

    cols = [c for c in H.HOUSING_NUMERIC]
    nulls_after = table.select([F.sum(F.col(c).isNull().cast("int")).alias(c) for c in cols]).first()
    nulls_before = raw.select([F.sum((F.col(c).isNull() | F.isnan(c)).cast("int")).alias(c) for c in cols]).first()
    blanked = sum(nulls_after[c] - nulls_before[c] for c in cols)
    assert counts.agg(F.sum("changed")).first()[0] == blanked
