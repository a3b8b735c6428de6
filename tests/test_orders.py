"""Order ingestion and product-name term weights against DuckDB statements."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_frames_match, compare_with_sql, data_dir, duck, odd_dir
from featureforge.plans import orders as O
from featureforge.sources.tables import read_table

CASES = [
    (O.run_ingest_order_history, O.INGEST_ORDER_HISTORY_SQL),
    (O.run_ingest_order_lines, O.INGEST_ORDER_LINES_SQL),
    (O.run_product_name_tfidf, O.PRODUCT_NAME_TFIDF_SQL),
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


def test_orders_independent_of_batches_and_reruns(spark):
    folder = data_dir()
    raw = read_table(spark, folder, "baskets")
    cut = raw.select(F.percentile_approx(F.unix_micros("landed_at"), 0.5)).first()[0]
    late_first = raw.filter(F.unix_micros("landed_at") > cut).unionByName(raw.filter(F.unix_micros("landed_at") <= cut))
    redelivered = late_first.unionByName(raw.limit(100))
    out = tempfile.mkdtemp(prefix="ff-orders-")
    O.ingest_orders(redelivered, out)
    again = O.ingest_orders(redelivered, out).toPandas()
    assert_frames_match(again, duck(folder).sql(O.INGEST_ORDER_HISTORY_SQL).df())
    bad = spark.read.parquet(f"{out}/quarantine")
    assert bad.filter(F.col("reason").isNull()).count() == 0


def test_invalid_order_rows_get_a_reason(spark):
    # Made-up order rows, one per rule, plus one valid row.
    rows = [(1, 1, "prior", 1, 0, 24, None), (2, 1, "prior", 1, 7, 1, None), (3, 1, "prior", 0, 1, 1, None),
            (4, 1, "Prior", 1, 1, 1, None), (5, 1, "train", 2, 1, 1, 31.0), (6, 1, "test", 2, 1, 1, 30.0)]
    df = spark.createDataFrame(rows, "order_id long, user_id long, eval_set string, order_number short, "
                                     "order_dow byte, order_hour_of_day byte, days_since_prior_order float")
    out = tempfile.mkdtemp(prefix="ff-orders-")
    good = O.ingest_orders(df, out)
    assert [r.order_id for r in good.collect()] == [6]
    reasons = {r.order_id: r.reason for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert reasons == {1: "order_hour_of_day outside 0-23", 2: "order_dow outside 0-6", 3: "order_number below 1",
                       4: "eval_set not prior, train or test", 5: "days_since_prior_order outside 0-30"}
