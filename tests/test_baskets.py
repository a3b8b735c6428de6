"""Basket jobs against their DuckDB statements, on the regular and the odd test tables."""

from __future__ import annotations

import itertools

import pytest

from conftest import compare_with_sql, data_dir, odd_dir
from featureforge.operators import baskets as B
from featureforge.operators.baskets import best_expected_f1
from featureforge.plans import baskets as P

CASES = [
    (P.run_product_reorder_features, P.PRODUCT_REORDER_FEATURES_SQL),
    (P.run_product_reach, P.PRODUCT_REACH_SQL),
    (P.run_category_reorder_features, P.CATEGORY_REORDER_FEATURES_SQL),
    (P.run_user_order_features, P.USER_ORDER_FEATURES_SQL),
    (P.run_user_aisle_features, P.USER_AISLE_FEATURES_SQL),
    (P.run_user_product_features, P.USER_PRODUCT_FEATURES_SQL),
    (P.run_cart_position_features, P.CART_POSITION_FEATURES_SQL),
    (P.run_repeat_purchase_gap, P.REPEAT_PURCHASE_GAP_SQL),
    (P.run_reorder_candidates, P.REORDER_CANDIDATES_SQL),
    (P.run_threshold_baskets, P.THRESHOLD_BASKETS_SQL),
    (P.run_above_mean_baskets, P.ABOVE_MEAN_BASKETS_SQL),
    (P.run_adaptive_threshold_baskets, P.ADAPTIVE_THRESHOLD_BASKETS_SQL),
    (P.run_basket_f1_evaluation, P.BASKET_F1_EVALUATION_SQL),
    (P.run_basket_threshold_sweep, P.BASKET_THRESHOLD_SWEEP_SQL),
    (P.run_user_folds, P.USER_FOLDS_SQL),
    (P.run_user_top_aisle, P.USER_TOP_AISLE_SQL),
    (P.run_target_user_overlap, P.TARGET_USER_OVERLAP_SQL),
    (P.run_order_time_profile, P.ORDER_TIME_PROFILE_SQL),
    (P.run_department_cumulative_share, P.DEPARTMENT_CUMULATIVE_SHARE_SQL),
    (P.run_top_products_per_department, P.TOP_PRODUCTS_PER_DEPARTMENT_SQL),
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


def _brute_expected_f1(p, k, with_none):
    """Expected F1 by enumerating every outcome of the independent candidates."""
    n = len(p)
    total = 0.0
    for outcome in itertools.product([0, 1], repeat=n):
        prob = 1.0
        for x, q in zip(outcome, p):
            prob *= q if x else 1 - q
        truth = {i for i, x in enumerate(outcome) if x} or {"None"}
        pred = set(range(k)) | ({"None"} if with_none else set())
        inter = len(pred & truth)
        total += prob * (2 * inter / (len(pred) + len(truth)))
    return total


@pytest.mark.parametrize("probs", [[0.3, 0.2], [0.9], [0.05], [0.6, 0.6, 0.1], [0.5, 0.4, 0.3, 0.2, 0.1, 0.05],
                                   [0.99, 0.98, 0.01, 0.01], []])
def test_expected_f1_matches_enumeration(probs):
    k, with_none, value = best_expected_f1(probs)
    best = max([(_brute_expected_f1(probs, kk, True), kk, True) for kk in range(len(probs) + 1)]
               + [(_brute_expected_f1(probs, kk, False), kk, False) for kk in range(1, len(probs) + 1)],
               key=lambda t: t[0])
    assert value == pytest.approx(best[0], abs=1e-9)
    assert _brute_expected_f1(probs, k, with_none) == pytest.approx(value, abs=1e-9)


def test_expected_f1_example():
    k, with_none, value = best_expected_f1([0.3, 0.2])
    assert (k, with_none) == (1, True)
    assert value == pytest.approx(0.563333, abs=1e-6)


def test_expected_f1_query_is_consistent(spark):
    out = P.run_expected_f1_baskets(spark, data_dir()).toPandas()
    assert len(out) > 0
    assert out["expected_f1"].between(0, 1).all()
    for _, r in out.iterrows():
        toks = r["products"].split(" ")
        assert (toks[-1] == "None") == bool(r["with_none"])
        assert len([t for t in toks if t != "None"]) == r["k"]


@pytest.mark.parametrize("probs", [[0.3, 0.2], [0.9, 0.5, 0.1], [0.45, 0.4, 0.4], [0.05], []])
def test_none_stands_alone_where_asked(probs):
    k, with_none, value = best_expected_f1(probs, none_alone=True)
    assert with_none == (k == 0)
    allowed = [_brute_expected_f1(probs, n, n == 0) for n in range(len(probs) + 1)]
    assert value == pytest.approx(allowed[k]) == pytest.approx(max(allowed))


def test_parts_of_the_order_history_grow_with_its_lines(spark, monkeypatch):
    monkeypatch.setattr(B, "LINES_PER_TASK", 10)
    for n in (200, 400):
        orders = spark.range(n // 4).selectExpr("id AS order_id", "id % 7 AS user_id", "'prior' AS eval_set", "1 AS order_number",
                                                "0 AS order_dow", "0 AS order_hour_of_day", "0.0 AS days_since_prior_order")
        lines = spark.range(n).selectExpr("id div 4 AS order_id", "id AS product_id", "1 AS add_to_cart_order", "0 AS reordered")
        history = B.history(*B.distinct_tables(orders.union(orders), lines))
        assert history.count() == n
        assert history.rdd.getNumPartitions() == n // 10


def test_parts_stay_few_enough_to_be_dealt_out_unsorted(spark, monkeypatch):
    monkeypatch.setattr(B, "LINES_PER_TASK", 10)
    assert [B.order_parts(spark.range(lines)) for lines in (1500, 5000, 40000)] == [150, 200, 1000]
