"""Order-file ingestion and product-name term weights for the grocery workload.

The ingest jobs read raw order and order-line files under declared schemas, drop re-delivered
copies, send invalid rows to a quarantine output with the reason, and overwrite the clean table
as a whole. The result depends only on the set of rows delivered, never on their arrival order or
batching, so a stopped run is simply run again: overwrite replaces any partial output.

``run_*`` functions take a session and the table folder; ``*_SQL`` constants state the same
results in DuckDB SQL for the test suite.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureforge.functions.columns import attach_one_row
from featureforge.session import run_path
from featureforge.sources.tables import read_table

EVAL_SETS = ["prior", "train", "test"]
ORDER_COLUMNS = ["order_id", "user_id", "eval_set", "order_number", "order_dow", "order_hour_of_day",
                 "days_since_prior_order"]
LINE_COLUMNS = ["order_id", "product_id", "add_to_cart_order", "reordered"]


def order_problem() -> Column:
    """The first rule an order row breaks, or NULL for a valid row."""
    c = F.col
    return (F.when(~c("order_hour_of_day").between(0, 23), "order_hour_of_day outside 0-23")
            .when(~c("order_dow").between(0, 6), "order_dow outside 0-6")
            .when(c("order_number") < 1, "order_number below 1")
            .when(~c("eval_set").isin(*EVAL_SETS), "eval_set not prior, train or test")
            .when(c("days_since_prior_order").isNotNull() & ~c("days_since_prior_order").between(0, 30),
                  "days_since_prior_order outside 0-30"))


def ingest_orders(raw: DataFrame, out_dir: str) -> DataFrame:
    """Distinct valid orders written to ``orders``; invalid rows, with the reason, to ``quarantine``."""
    spark = raw.sparkSession
    rows = raw.select(*ORDER_COLUMNS).distinct().withColumn("reason", order_problem())
    rows = rows.persist()
    rows.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    rows.filter(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(f"{out_dir}/orders")
    rows.unpersist()
    return spark.read.parquet(f"{out_dir}/orders").select(*ORDER_COLUMNS)


def run_ingest_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean orders table from the delivered order rows (re-deliveries and invalid rows removed)."""
    return ingest_orders(read_table(spark, data_dir, "baskets"), run_path(spark, "orders"))


INGEST_ORDER_HISTORY_SQL = """
SELECT DISTINCT order_id, user_id, eval_set, order_number, order_dow, order_hour_of_day, days_since_prior_order
FROM baskets
WHERE order_hour_of_day BETWEEN 0 AND 23 AND order_dow BETWEEN 0 AND 6 AND order_number >= 1
  AND eval_set IN ('prior', 'train', 'test')
  AND (days_since_prior_order IS NULL OR days_since_prior_order BETWEEN 0 AND 30)
"""


def ingest_lines(raw: DataFrame, orders: DataFrame, products: DataFrame, out_dir: str) -> DataFrame:
    """Distinct lines of known orders with a known-product flag; lines of unknown orders quarantined."""
    spark = raw.sparkSession
    lines = raw.select(*LINE_COLUMNS).distinct()
    known_orders = orders.select("order_id").distinct()
    known_products = products.select("product_id").distinct().withColumn("known_product", F.lit(True))
    flagged = lines.join(known_products, "product_id", "left") \
        .withColumn("known_product", F.coalesce("known_product", F.lit(False)))
    flagged.join(known_orders, "order_id", "left_anti").withColumn("reason", F.lit("unknown order")) \
        .write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    flagged.join(known_orders, "order_id", "left_semi").select(*LINE_COLUMNS, "known_product") \
        .write.mode("overwrite").parquet(f"{out_dir}/lines")
    return spark.read.parquet(f"{out_dir}/lines").select(*LINE_COLUMNS, "known_product")


def run_ingest_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean order-lines table: distinct lines of known orders, flagged for unknown products."""
    return ingest_lines(read_table(spark, data_dir, "basket_lines"), read_table(spark, data_dir, "baskets"),
                        read_table(spark, data_dir, "products"), run_path(spark, "order_lines"))


INGEST_ORDER_LINES_SQL = """
SELECT DISTINCT l.order_id, l.product_id, l.add_to_cart_order, l.reordered,
       l.product_id IN (SELECT product_id FROM products) AS known_product
FROM basket_lines l WHERE l.order_id IN (SELECT order_id FROM baskets)
"""


def name_terms(name: Column) -> Column:
    """Lower-cased terms of a product name: runs of letters and digits, at least 2 characters."""
    parts = F.split(F.lower(name), r"[^\p{L}\p{N}]+")
    return F.filter(parts, lambda t: F.length(t) >= 2)


def product_name_tfidf(products: DataFrame) -> DataFrame:
    """(product_id, term, tf, weight): smoothed TF-IDF of product names, L2-normalised per product."""
    p = products.select("product_id", "product_name").dropDuplicates(["product_id"])
    tf = p.select("product_id", F.explode(name_terms(F.col("product_name"))).alias("term")) \
        .groupBy("product_id", "term").agg(F.count(F.lit(1)).alias("tf"))
    n = p.agg(F.count(F.lit(1)).alias("_n"))
    df_ = tf.groupBy("term").agg(F.count(F.lit(1)).alias("_df"))
    idf = attach_one_row(df_, n).select("term", (F.log((1 + F.col("_n")) / (1 + F.col("_df"))) + 1).alias("_idf"))
    raw = tf.join(idf, "term").withColumn("_w", F.col("tf") * F.col("_idf"))
    norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy("product_id")))
    return raw.select("product_id", "term", F.col("tf").cast("int"), (F.col("_w") / norm).alias("weight"))


def run_product_name_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF term weights of every product name (one document per product)."""
    return product_name_tfidf(read_table(spark, data_dir, "products"))


PRODUCT_NAME_TFIDF_SQL = r"""
WITH p AS (SELECT * FROM products QUALIFY row_number() OVER (PARTITION BY product_id) = 1),
t AS (SELECT product_id, unnest(regexp_split_to_array(lower(product_name), '[^\p{L}\p{N}]+')) AS term FROM p),
tf AS (SELECT product_id, term, count(*) AS tf FROM t WHERE length(term) >= 2 GROUP BY 1, 2),
n AS (SELECT count(*) AS n FROM p),
d AS (SELECT term, count(*) AS df FROM tf GROUP BY 1),
r AS (SELECT product_id, term, tf, tf * (ln((1 + n) / (1 + df)) + 1) AS w FROM tf JOIN d USING (term), n)
SELECT product_id, term, tf::INTEGER AS tf, w / sqrt(sum(w * w) OVER (PARTITION BY product_id)) AS weight FROM r
"""
