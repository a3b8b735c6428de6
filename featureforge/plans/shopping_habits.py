"""Products bought together, and how regularly each user buys each product.

Both jobs work on distinct lines of distinct prior orders.

``run_*`` functions take a session and the table folder; ``*_SQL`` constants state the same
results in DuckDB SQL for the test suite.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureforge.functions.columns import attach_one_row
from featureforge.operators import baskets as B
from featureforge.session import run_path
from featureforge.sources.tables import read_table

COMPANIONS = 5

HISTORY_CTE = """
WITH o AS (SELECT DISTINCT ON (order_id) * FROM baskets ORDER BY order_id, landed_at),
po AS (SELECT * FROM o WHERE eval_set = 'prior'),
h AS (SELECT DISTINCT l.order_id, l.product_id, po.user_id FROM basket_lines l JOIN po USING (order_id))
"""


def _prior(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Distinct orders, and ``(order_id, product_id, user_id)`` of the prior ones."""
    orders, lines = B.distinct_tables(read_table(spark, data_dir, "baskets"), read_table(spark, data_dir, "basket_lines"))
    return orders, B.history(orders, lines).select("order_id", "product_id", "user_id")


def bought_together(lines: DataFrame, keep: int = COMPANIONS) -> DataFrame:
    """The ``keep`` companions with the highest share of common orders, for every product of ``lines``.

    Pairs are formed within an order, which is as long as a cart, and counted before they are shuffled.
    Each unordered pair is counted once. ``lines`` has distinct ``(order_id, product_id)``.
    """
    carts = lines.groupBy("order_id").agg(F.sort_array(F.collect_list("product_id")).alias("cart"))
    first = carts.select("cart", F.posexplode("cart").alias("at", "a"))
    pairs = first.select("a", F.explode(F.slice("cart", F.col("at") + 2, F.size("cart"))).alias("b")).groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("together"))
    orders = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    total = carts.agg(F.count(F.lit(1)).alias("total"))
    counted = attach_one_row(pairs.join(orders.select(F.col("product_id").alias("a"), F.col("orders").alias("n_a")), "a").join(
        orders.select(F.col("product_id").alias("b"), F.col("orders").alias("n_b")), "b"), total)
    measured = counted.select("a", "b", "together", (F.col("together") / (F.col("n_a") + F.col("n_b") - F.col("together"))).alias("share"),
                              (F.col("together") * F.col("total") / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"))
    sides = F.explode(F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("companion_id")),
                              F.struct(F.col("b").alias("product_id"), F.col("a").alias("companion_id"))))
    rank = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("share"), "companion_id"))
    return measured.select(sides.alias("pair"), "together", "share", "lift").select("pair.*", "together", "share", "lift").withColumn(
        "rank", rank).filter(F.col("rank") <= keep).select("product_id", "rank", "companion_id", "together", "share", "lift")


def run_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five companions of every product, over all prior orders."""
    # The lines are read three times; written once, they need not be joined to their orders again.
    path = f"{run_path(spark, 'bought_together')}/lines"
    _prior(spark, data_dir)[1].write.parquet(path)
    return bought_together(spark.read.parquet(path))


BOUGHT_TOGETHER_SQL = HISTORY_CTE + f""",
n AS (SELECT product_id, count(*) AS n FROM h GROUP BY 1),
p AS (SELECT x.product_id, y.product_id AS companion_id, count(*) AS together
      FROM h x JOIN h y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY ALL),
m AS (SELECT p.product_id, companion_id, together, together / (a.n + b.n - together) AS share,
             together * (SELECT count(DISTINCT order_id) FROM h) / (a.n::DOUBLE * b.n) AS lift
      FROM p JOIN n a ON a.product_id = p.product_id JOIN n b ON b.product_id = companion_id)
SELECT product_id, (row_number() OVER (PARTITION BY product_id ORDER BY share DESC, companion_id))::INT AS rank,
       companion_id, together, share, lift FROM m QUALIFY rank <= {COMPANIONS}
"""


def run_purchase_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streak, latest intervals, usual interval and time since the last purchase, per user and product.

    Clocks run per user over the orders, which are few, and are joined to the lines. All purchases of a
    product by one user meet in one row, as a list of days no longer than the user's orders.
    """
    orders, lines = _prior(spark, data_dir)
    by_user = Window.partitionBy("user_id").orderBy("order_number", "order_id")
    gap = F.coalesce(F.col("days_since_prior_order").cast("double"), F.lit(0.0))
    placed = B.prior_orders(orders).withColumn("place", F.row_number().over(by_user))
    step = F.when(F.col("place") == 1, 0.0).otherwise(gap)
    clocks = placed.select("user_id", "order_id", "place", F.sum(step).over(by_user.rowsBetween(Window.unboundedPreceding, 0)).alias("day"))
    users = clocks.groupBy("user_id").agg(F.max("place").alias("orders"), F.max("day").alias("today"))
    targets = orders.filter(F.col("eval_set").isin("train", "test")).groupBy("user_id").agg(
        F.min_by(gap, F.struct("order_number", "order_id")).alias("wait"))
    bought = lines.join(clocks.drop("user_id"), "order_id").groupBy("user_id", "product_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "day"))).alias("buys"))
    rows = bought.join(users, "user_id").join(targets, "user_id", "left")
    count = F.size("buys")
    days = F.transform("buys", lambda b: b["day"])
    rows = rows.select(
        "user_id", "product_id", "orders", F.element_at(days, -1).alias("last_day"), (F.col("today") + F.col("wait")).alias("target_day"),
        F.zip_with(F.slice(days, 2, count), F.slice(days, 1, count - 1), lambda later, earlier: later - earlier).alias("gaps"),
        # Counted from the latest order back, the purchases of the streak keep step with the orders.
        F.size(F.filter(F.transform(F.reverse("buys"), lambda b, i: b["place"] + i), lambda p: p == F.col("orders"))).alias("streak"))
    ordered, n = F.sort_array("gaps"), F.size("gaps")

    def gap_back(i: int) -> Column:
        return F.when(n >= i, F.element_at("gaps", -i))

    middle = (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2
    mean = F.aggregate("gaps", F.lit(0.0), lambda total, g: total + g) / F.nullif(n, F.lit(0))
    since = F.col("target_day") - F.col("last_day")
    return rows.select(
        "user_id", "product_id", "streak", gap_back(1).alias("last_gap"), gap_back(2).alias("prev1_gap"), gap_back(3).alias("prev2_gap"),
        F.when(n > 0, middle).alias("median_gap"), mean.alias("mean_gap"), since.alias("days_since"), F.try_divide(since, mean).alias("overdue"))


PURCHASE_RHYTHM_SQL = HISTORY_CTE + """,
s AS (SELECT user_id, order_id, row_number() OVER w AS place,
             CASE WHEN row_number() OVER w = 1 THEN 0 ELSE coalesce(days_since_prior_order, 0) END::DOUBLE AS step
      FROM po WINDOW w AS (PARTITION BY user_id ORDER BY order_number, order_id)),
c AS (SELECT *, sum(step) OVER (PARTITION BY user_id ORDER BY place) AS day, count(*) OVER (PARTITION BY user_id) AS orders FROM s),
u AS (SELECT user_id, max(day) AS today FROM c GROUP BY 1),
t AS (SELECT DISTINCT ON (user_id) user_id, coalesce(days_since_prior_order, 0)::DOUBLE AS wait FROM o
      WHERE eval_set IN ('train', 'test') ORDER BY user_id, order_number, order_id),
b AS (SELECT h.user_id, product_id, place, day, orders, day - lag(day) OVER w AS gap,
             row_number() OVER (PARTITION BY h.user_id, product_id ORDER BY place DESC) AS back
      FROM h JOIN c USING (order_id) WINDOW w AS (PARTITION BY h.user_id, product_id ORDER BY place)),
g AS (SELECT user_id, product_id, count(*) FILTER (place + back - 1 = orders)::INT AS streak,
             max(gap) FILTER (back = 1) AS last_gap, max(gap) FILTER (back = 2) AS prev1_gap, max(gap) FILTER (back = 3) AS prev2_gap,
             median(gap) AS median_gap, avg(gap) AS mean_gap, max(day) AS last_day FROM b GROUP BY ALL)
SELECT user_id, product_id, streak, last_gap, prev1_gap, prev2_gap, median_gap, mean_gap, today + wait - last_day AS days_since,
       (today + wait - last_day) / nullif(mean_gap, 0) AS overdue
FROM g JOIN u USING (user_id) LEFT JOIN t USING (user_id)
"""
