"""Grocery next-basket jobs over the ``baskets`` / ``basket_lines`` star schema.

Each ``run_*`` function takes a session and the folder holding the tables and returns the lazy
result. The ``*_SQL`` constants state the same results in DuckDB SQL over views named like the
tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureforge.functions.columns import attach_one_row, hash_bucket
from featureforge.operators import baskets as B
from featureforge.operators.ranking import top_k_per_group
from featureforge.sources.tables import read_table

USER_FOLD_SEED = 17
SWEEP_THRESHOLDS = [0.05, 0.10, 0.15, 0.20, 0.25, 0.30, 0.35, 0.40, 0.45, 0.50]


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    orders, lines = B.distinct_tables(read_table(spark, data_dir, "baskets"), read_table(spark, data_dir, "basket_lines"))
    return orders, lines, B.history(orders, lines)


# Shared DuckDB prefix: distinct orders, distinct lines and the prior-order history.
HISTORY_CTE = """
WITH o AS (SELECT DISTINCT order_id, user_id, eval_set, order_number, order_dow, order_hour_of_day,
                  days_since_prior_order FROM baskets),
l AS (SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered FROM basket_lines),
h AS (SELECT l.*, o.user_id, o.order_number, o.order_dow, o.order_hour_of_day, o.days_since_prior_order
      FROM l JOIN o USING (order_id) WHERE o.eval_set = 'prior'),
po AS (SELECT * FROM o WHERE eval_set = 'prior'),
un AS (SELECT user_id, count(*) AS user_orders FROM po GROUP BY user_id)
"""


def run_product_reorder_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: purchases, reorders, first/second-time buyers, reorder probabilities, timing."""
    _, _, hist = _inputs(spark, data_dir)
    return B.product_reorder_features(hist)


PRODUCT_REORDER_FEATURES_SQL = HISTORY_CTE + """,
pp AS (SELECT user_id, product_id, count(*) AS n FROM h GROUP BY 1, 2),
pb AS (SELECT product_id, count(*) AS first_buyers, count(*) FILTER (WHERE n >= 2) AS second_buyers
       FROM pp GROUP BY 1),
pl AS (SELECT product_id, count(*) AS purchases, sum(reordered)::BIGINT AS reorders,
              avg(add_to_cart_order) AS mean_cart_position,
              avg(CASE WHEN add_to_cart_order = 1 THEN 1.0 ELSE 0.0 END) AS first_in_cart_rate,
              avg(order_hour_of_day) AS mean_hour, avg(order_dow) AS mean_dow
       FROM h GROUP BY 1)
SELECT product_id, purchases, reorders, first_buyers, second_buyers,
       second_buyers / NULLIF(first_buyers, 0)::DOUBLE AS reorder_prob,
       reorders / NULLIF(purchases, 0)::DOUBLE AS reorder_ratio,
       1 + reorders / NULLIF(first_buyers, 0)::DOUBLE AS reorder_times,
       mean_cart_position, first_in_cart_rate, mean_hour, mean_dow
FROM pl JOIN pb USING (product_id)
"""


def run_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: distinct buyers, distinct repeat buyers and the repeat share."""
    _, _, hist = _inputs(spark, data_dir)
    return B.product_reach(hist)


PRODUCT_REACH_SQL = HISTORY_CTE + """,
pp AS (SELECT user_id, product_id, count(*) AS n FROM h GROUP BY 1, 2)
SELECT product_id, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       (count(*) FILTER (WHERE n >= 2)) / count(*)::DOUBLE AS repeat_share
FROM pp GROUP BY 1
"""


def run_category_reorder_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder measures at aisle and department level."""
    _, _, hist = _inputs(spark, data_dir)
    return B.category_reorder_features(
        hist, read_table(spark, data_dir, "products"), read_table(spark, data_dir, "aisles"),
        read_table(spark, data_dir, "departments"))


CATEGORY_REORDER_FEATURES_SQL = HISTORY_CTE + """,
k AS (SELECT h.*, p.aisle_id, p.department_id FROM h JOIN products p USING (product_id)),
c AS (SELECT 'aisle' AS level, aisle_id AS category_id, user_id, reordered FROM k
      UNION ALL SELECT 'department', department_id, user_id, reordered FROM k),
cu AS (SELECT level, category_id, user_id, count(*) AS n, sum(reordered) AS r FROM c GROUP BY 1, 2, 3),
names AS (SELECT 'aisle' AS level, aisle_id AS category_id, min(aisle) AS name FROM aisles GROUP BY 2
          UNION ALL SELECT 'department', department_id, min(department) FROM departments GROUP BY 2)
SELECT level, category_id::INTEGER AS category_id, names.name, sum(n)::BIGINT AS purchases,
       sum(r)::BIGINT AS reorders, sum(r) / sum(n)::DOUBLE AS reorder_ratio, count(*) AS buyers,
       count(*) AS first_buyers, count(*) FILTER (WHERE n >= 2) AS second_buyers,
       (count(*) FILTER (WHERE n >= 2)) / count(*)::DOUBLE AS reorder_prob
FROM cu LEFT JOIN names USING (level, category_id)
GROUP BY level, category_id, names.name
"""


def run_user_order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: order count, gap/weekday/hour statistics and item/basket/reorder statistics."""
    orders, _, hist = _inputs(spark, data_dir)
    return B.user_order_features(orders, hist)


USER_ORDER_FEATURES_SQL = HISTORY_CTE + """,
ou AS (SELECT user_id, count(*) AS orders, max(order_number)::INTEGER AS max_order_number,
              sum(days_since_prior_order)::DOUBLE AS sum_gap, avg(days_since_prior_order) AS mean_gap,
              stddev_samp(days_since_prior_order) AS std_gap, avg(order_dow) AS mean_dow,
              avg(order_hour_of_day) AS mean_hour, stddev_samp(order_hour_of_day) AS std_hour
       FROM po GROUP BY 1),
iu AS (SELECT user_id, count(*) AS items, count(DISTINCT product_id) AS distinct_items,
              sum(reordered) FILTER (WHERE order_number > 1) AS re1,
              count(*) FILTER (WHERE order_number > 1) AS l1
       FROM h GROUP BY 1)
SELECT ou.user_id, orders, max_order_number, sum_gap, mean_gap, std_gap, mean_dow, mean_hour, std_hour,
       coalesce(items, 0) AS items, coalesce(distinct_items, 0) AS distinct_items,
       coalesce(items, 0) / orders::DOUBLE AS mean_basket, re1 / NULLIF(l1, 0)::DOUBLE AS reorder_ratio
FROM ou LEFT JOIN iu USING (user_id)
"""


def run_user_aisle_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and aisle: items, reorders, reorder rate, order share and timing statistics."""
    orders, _, hist = _inputs(spark, data_dir)
    return B.user_category_features(orders, hist, read_table(spark, data_dir, "products"), "aisle_id")


USER_AISLE_FEATURES_SQL = HISTORY_CTE + """
SELECT user_id, p.aisle_id::INTEGER AS aisle_id, count(*) AS items, sum(reordered)::BIGINT AS reorders,
       sum(reordered) / count(*)::DOUBLE AS reorder_rate, count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) / any_value(un.user_orders)::DOUBLE AS order_share,
       avg(add_to_cart_order) AS mean_cart_position, avg(order_hour_of_day) AS mean_hour,
       avg(order_dow) AS mean_dow, max(order_number)::INTEGER AS last_order_number
FROM h JOIN products p USING (product_id) JOIN un USING (user_id)
GROUP BY user_id, p.aisle_id
"""


def run_user_product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and previously bought product: counts, order span, rates, recency, cart position."""
    orders, _, hist = _inputs(spark, data_dir)
    return B.user_product_features(orders, hist)


USER_PRODUCT_FEATURES_SQL = HISTORY_CTE + """,
ui AS (SELECT user_id, count(*) AS user_items FROM h GROUP BY 1),
up AS (SELECT user_id, product_id, count(*) AS n, min(order_number)::INTEGER AS first_order,
              max(order_number)::INTEGER AS last_order, sum(reordered) AS r,
              avg(add_to_cart_order) AS mean_cart_position, avg(order_hour_of_day) AS mean_hour,
              avg(order_dow) AS mean_dow
       FROM h GROUP BY 1, 2)
SELECT user_id, product_id, n, first_order, last_order, n / user_orders::DOUBLE AS order_rate,
       (user_orders - last_order)::INTEGER AS orders_since_last,
       n / NULLIF(user_orders - first_order + 1, 0)::DOUBLE AS rate_since_first,
       r / n::DOUBLE AS reorder_share, n / user_items::DOUBLE AS item_share,
       mean_cart_position, mean_hour, mean_dow
FROM up JOIN un USING (user_id) JOIN ui USING (user_id)
"""


def run_cart_position_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and product: mean/median distance from cart end and relative cart position."""
    _, _, hist = _inputs(spark, data_dir)
    return B.cart_position_features(hist)


CART_POSITION_FEATURES_SQL = HISTORY_CTE + """,
s AS (SELECT h.*, count(*) OVER (PARTITION BY order_id) AS size FROM h)
SELECT user_id, product_id, avg(size - add_to_cart_order)::DOUBLE AS mean_from_end,
       median((size - add_to_cart_order)::DOUBLE) AS median_from_end,
       avg(add_to_cart_order / size::DOUBLE) AS mean_relative,
       median(add_to_cart_order / size::DOUBLE) AS median_relative
FROM s GROUP BY 1, 2
"""


def run_repeat_purchase_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per purchase: occurrence, days since the same user last bought the product, running items."""
    orders, _, hist = _inputs(spark, data_dir)
    return B.repeat_purchase_gap(orders, hist)


REPEAT_PURCHASE_GAP_SQL = HISTORY_CTE + """,
k AS (SELECT order_id, count(*) AS k FROM h GROUP BY 1),
steps AS (SELECT po.order_id, po.user_id, po.order_number, coalesce(k.k, 0) AS k,
                 CASE WHEN row_number() OVER (PARTITION BY po.user_id ORDER BY po.order_number, po.order_id) = 1
                      THEN 0.0 ELSE coalesce(days_since_prior_order::DOUBLE, 0.0) END AS step
          FROM po LEFT JOIN k USING (order_id)),
clk AS (SELECT order_id,
               sum(step) OVER (PARTITION BY user_id ORDER BY order_number, order_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS clock_days,
               sum(k) OVER (PARTITION BY user_id ORDER BY order_number, order_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_items
        FROM steps)
SELECT order_id, product_id, user_id, order_number, clock_days,
       row_number() OVER w AS occurrence,
       clock_days - lag(clock_days) OVER w AS gap_days, running_items
FROM h JOIN clk USING (order_id)
WINDOW w AS (PARTITION BY user_id, product_id ORDER BY order_number, order_id)
"""


def run_reorder_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target order and previously bought product: reorder label and core features."""
    orders, lines, hist = _inputs(spark, data_dir)
    return B.reorder_candidates(orders, lines, hist)


CANDIDATES_CTE = HISTORY_CTE + """,
tg AS (SELECT order_id, user_id, eval_set, days_since_prior_order AS target_gap FROM o
       WHERE eval_set IN ('train', 'test')),
up AS (SELECT user_id, product_id, count(*) AS n, max(order_number) AS last_order FROM h GROUP BY 1, 2),
hit AS (SELECT DISTINCT order_id, product_id FROM l WHERE reordered = 1),
cand AS (SELECT tg.order_id, tg.user_id, up.product_id, tg.eval_set,
                CASE WHEN tg.eval_set = 'train' THEN (CASE WHEN hit.order_id IS NULL THEN 0 ELSE 1 END) END::TINYINT
                    AS label,
                up.n, up.n / un.user_orders::DOUBLE AS order_rate,
                (un.user_orders - up.last_order)::INTEGER AS orders_since_last, un.user_orders,
                tg.target_gap::FLOAT AS target_gap
         FROM up JOIN un USING (user_id) JOIN tg USING (user_id)
         LEFT JOIN hit ON hit.order_id = tg.order_id AND hit.product_id = up.product_id),
truth AS (SELECT tg.order_id, string_agg(hit.product_id::VARCHAR, ' ' ORDER BY hit.product_id) AS ids,
                 count(hit.product_id) AS tsize
          FROM tg LEFT JOIN hit USING (order_id) WHERE tg.eval_set = 'train' GROUP BY tg.order_id)
"""

REORDER_CANDIDATES_SQL = CANDIDATES_CTE + "SELECT * FROM cand"


def run_threshold_baskets(spark: SparkSession, data_dir: str, threshold: float = 0.2) -> DataFrame:
    """Per target order: products whose order-rate score exceeds the threshold, or 'None'."""
    orders, lines, hist = _inputs(spark, data_dir)
    cand = B.candidates(orders, hist)
    return B.baskets_by_threshold(orders, lines, cand, threshold)


THRESHOLD_BASKETS_SQL = CANDIDATES_CTE + """,
pick AS (SELECT order_id, string_agg(product_id::VARCHAR, ' ' ORDER BY product_id) AS ids
         FROM cand WHERE order_rate > 0.2::DOUBLE GROUP BY 1)
SELECT tg.order_id, tg.eval_set, coalesce(pick.ids, 'None') AS products,
       CASE WHEN tg.eval_set = 'train' THEN coalesce(truth.ids, 'None') END AS truth
FROM tg LEFT JOIN pick USING (order_id) LEFT JOIN truth USING (order_id)
WHERE tg.user_id IN (SELECT user_id FROM un)
"""


def run_above_mean_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target order: candidates scoring at least the order's mean candidate score.

    Every candidate of an order shares the denominator N of ``order_rate = n / N``, so the test
    ``score >= mean`` is evaluated exactly as ``n * count >= sum(n)``.
    """
    orders, _, hist = _inputs(spark, data_dir)
    cand = B.candidates(orders, hist)
    w = Window.partitionBy("order_id")
    kept = cand.withColumn("_sum", F.sum("n").over(w)).withColumn("_cnt", F.count(F.lit(1)).over(w))
    kept = kept.filter(F.col("n") * F.col("_cnt") >= F.col("_sum"))
    out = kept.groupBy("order_id").agg(F.collect_list("product_id").alias("ids"))
    return out.select("order_id", B.basket_text(F.col("ids")).alias("products"),
                      F.size("ids").cast("int").alias("size"))


ABOVE_MEAN_BASKETS_SQL = CANDIDATES_CTE + """,
m AS (SELECT *, sum(n) OVER (PARTITION BY order_id) AS s, count(*) OVER (PARTITION BY order_id) AS c FROM cand)
SELECT order_id, string_agg(product_id::VARCHAR, ' ' ORDER BY product_id) AS products, count(*)::INTEGER AS size
FROM m WHERE n * c >= s GROUP BY 1
"""


def run_adaptive_threshold_baskets(spark: SparkSession, data_dir: str, small_order: int = 20) -> DataFrame:
    """Test-order baskets with per-product thresholds learned from train orders' actual reorders."""
    orders, lines, hist = _inputs(spark, data_dir)
    cand = B.reorder_candidates(orders, lines, hist)
    prod = cand.filter((F.col("eval_set") == "train") & (F.col("label") == 1)).groupBy("product_id").agg(
        F.avg("order_rate").alias("pthr"))
    glob = prod.agg(F.avg("pthr").alias("gthr"))
    test = cand.filter(F.col("eval_set") == "test").join(prod, "product_id", "left")
    per = test.groupBy("order_id").agg(F.count(F.lit(1)).alias("c"), F.avg("pthr").alias("othr"))
    per = attach_one_row(per, glob)
    per = per.select("order_id", F.when(F.col("c") <= small_order, F.coalesce("othr", "gthr"))
                     .otherwise(F.col("gthr")).alias("threshold"))
    scored = test.join(per, "order_id")
    out = scored.groupBy("order_id", "threshold").agg(
        F.collect_list(F.when(F.col("order_rate") > F.col("threshold"), F.col("product_id"))).alias("ids"))
    return out.select("order_id", "threshold", B.basket_text(F.col("ids")).alias("products"))


ADAPTIVE_THRESHOLD_BASKETS_SQL = CANDIDATES_CTE + """,
pt AS (SELECT product_id, avg(order_rate) AS pthr FROM cand WHERE eval_set = 'train' AND label = 1 GROUP BY 1),
g AS (SELECT avg(pthr) AS gthr FROM pt),
t AS (SELECT cand.*, pt.pthr FROM cand LEFT JOIN pt USING (product_id) WHERE eval_set = 'test'),
ot AS (SELECT order_id, CASE WHEN count(*) <= 20 THEN coalesce(avg(pthr), (SELECT gthr FROM g))
                             ELSE (SELECT gthr FROM g) END AS threshold
       FROM t GROUP BY 1)
SELECT order_id, threshold,
       coalesce(string_agg(CASE WHEN order_rate > threshold THEN product_id::VARCHAR END, ' ' ORDER BY product_id),
                'None') AS products
FROM t JOIN ot USING (order_id) GROUP BY order_id, threshold
"""


def run_expected_f1_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target order: the top-k prefix and 'None' choice that maximise expected F1."""
    orders, _, hist = _inputs(spark, data_dir)
    cand = B.candidates(orders, hist)
    return B.expected_f1_choice(cand, "order_rate")


def run_basket_f1_evaluation(spark: SparkSession, data_dir: str, threshold: float = 0.2) -> DataFrame:
    """Mean per-order F1 of threshold baskets against the actual reorders of train orders."""
    orders, lines, hist = _inputs(spark, data_dir)
    cand = B.reorder_candidates(orders, lines, hist)
    bk = B.baskets_by_threshold(orders, lines, cand, threshold).filter(F.col("eval_set") == "train")
    f1 = bk.select(B.set_f1(F.array_distinct(F.split("products", " ")),
                            F.array_distinct(F.split("truth", " "))).alias("f1"))
    o = f1.agg(F.count(F.lit(1)).alias("orders"), F.avg("f1").alias("mean_f1"))
    c = cand.filter(F.col("eval_set") == "train").agg(
        F.count(F.lit(1)).alias("candidates"), F.count_if(F.col("label") == 1).alias("positives"))
    return attach_one_row(o, c).select("orders", "candidates", "positives", "mean_f1")


BASKET_F1_EVALUATION_SQL = CANDIDATES_CTE + """,
tr AS (SELECT order_id FROM tg WHERE eval_set = 'train' AND user_id IN (SELECT user_id FROM un)),
p AS (SELECT order_id, count(*) FILTER (WHERE order_rate > 0.2::DOUBLE) AS p,
             count(*) FILTER (WHERE order_rate > 0.2::DOUBLE AND label = 1) AS tp
      FROM cand WHERE eval_set = 'train' GROUP BY 1),
f AS (SELECT tr.order_id, coalesce(p.p, 0) AS p, coalesce(p.tp, 0) AS tp, truth.tsize
      FROM tr LEFT JOIN p USING (order_id) LEFT JOIN truth USING (order_id))
SELECT (SELECT count(*) FROM f) AS orders,
       (SELECT count(*) FROM cand WHERE eval_set = 'train') AS candidates,
       (SELECT count(*) FROM cand WHERE eval_set = 'train' AND label = 1) AS positives,
       (SELECT avg(CASE WHEN p = 0 AND tsize = 0 THEN 1.0 WHEN p = 0 OR tsize = 0 THEN 0.0
                        ELSE 2.0 * tp / (p + tsize) END) FROM f) AS mean_f1
"""


def run_basket_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean per-order F1 and mean basket size of train-order baskets at each grid threshold."""
    orders, lines, hist = _inputs(spark, data_dir)
    cand = B.reorder_candidates(orders, lines, hist)
    return B.threshold_sweep(orders, lines, cand, SWEEP_THRESHOLDS)


BASKET_THRESHOLD_SWEEP_SQL = CANDIDATES_CTE + """,
grid AS (SELECT unnest([0.05, 0.10, 0.15, 0.20, 0.25, 0.30, 0.35, 0.40, 0.45, 0.50]::DOUBLE[]) AS threshold),
tr AS (SELECT order_id FROM tg WHERE eval_set = 'train' AND user_id IN (SELECT user_id FROM un)),
p AS (SELECT threshold, order_id, count(*) FILTER (WHERE order_rate > threshold) AS p,
             count(*) FILTER (WHERE order_rate > threshold AND label = 1) AS tp
      FROM cand, grid WHERE eval_set = 'train' GROUP BY 1, 2),
f AS (SELECT grid.threshold, tr.order_id, coalesce(p.p, 0) AS p, coalesce(p.tp, 0) AS tp, truth.tsize
      FROM tr CROSS JOIN grid LEFT JOIN p ON p.order_id = tr.order_id AND p.threshold = grid.threshold
      LEFT JOIN truth ON truth.order_id = tr.order_id)
SELECT threshold,
       avg(CASE WHEN p = 0 AND tsize = 0 THEN 1.0 WHEN p = 0 OR tsize = 0 THEN 0.0
                ELSE 2.0 * tp / (p + tsize) END)::DOUBLE AS mean_f1,
       avg(CASE WHEN p = 0 THEN 1 ELSE p END)::DOUBLE AS mean_size
FROM f GROUP BY threshold
"""


def run_user_folds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Users with a train order, each in one of k folds chosen by a hash of user_id alone."""
    orders = B.distinct_orders(read_table(spark, data_dir, "baskets", ["order_id", "user_id", "eval_set",
                                                                       "order_number", "order_dow",
                                                                       "order_hour_of_day",
                                                                       "days_since_prior_order"]))
    users = orders.filter(F.col("eval_set") == "train").select("user_id").distinct()
    return users.select("user_id", hash_bucket(USER_FOLD_SEED, k, "user_id").alias("fold"))


USER_FOLDS_SQL = """
SELECT DISTINCT user_id,
       floor(('0x' || substr(md5('17:' || user_id::VARCHAR), 1, 8))::UBIGINT::DOUBLE / 4294967296.0 * 5)::INTEGER
           AS fold
FROM baskets WHERE eval_set = 'train'
"""


def run_user_top_aisle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's most bought aisle and department (smallest id on ties) and the tie count."""
    _, _, hist = _inputs(spark, data_dir)
    known = hist.join(read_table(spark, data_dir, "products", ["product_id", "aisle_id", "department_id"]),
                      "product_id")
    a = known.groupBy("user_id", "aisle_id").agg(F.count(F.lit(1)).alias("c"))
    a = a.groupBy("user_id").agg(F.max(F.struct(F.col("c"), (-F.col("aisle_id")).alias("neg"))).alias("t"))
    d = known.groupBy("user_id", "department_id").agg(F.count(F.lit(1)).alias("c"))
    d = d.withColumn("m", F.max("c").over(Window.partitionBy("user_id")))
    d = d.groupBy("user_id").agg(
        F.max(F.struct(F.col("c"), (-F.col("department_id")).alias("neg"))).alias("t"),
        F.count_if(F.col("c") == F.col("m")).alias("ties"))
    return a.join(d, "user_id").select(
        "user_id", (-a["t.neg"]).cast("int").alias("top_aisle"), a["t.c"].cast("long").alias("aisle_lines"),
        (-d["t.neg"]).cast("int").alias("top_department"), d["t.c"].cast("long").alias("department_lines"),
        F.col("ties").cast("int").alias("tied_departments"))


USER_TOP_AISLE_SQL = HISTORY_CTE + """,
k AS (SELECT h.user_id, p.aisle_id, p.department_id FROM h JOIN products p USING (product_id)),
a AS (SELECT user_id, aisle_id, count(*) AS c FROM k GROUP BY 1, 2),
d AS (SELECT user_id, department_id, count(*) AS c FROM k GROUP BY 1, 2),
ta AS (SELECT user_id, arg_max(aisle_id, c * 100000 - aisle_id) AS top_aisle, max(c) AS aisle_lines
       FROM a GROUP BY 1),
td AS (SELECT user_id, arg_max(department_id, c * 100000 - department_id) AS top_department,
              max(c) AS department_lines FROM d GROUP BY 1),
tie AS (SELECT d.user_id, count(*) AS tied FROM d JOIN td ON d.user_id = td.user_id AND d.c = td.department_lines
        GROUP BY 1)
SELECT user_id, top_aisle::INTEGER AS top_aisle, aisle_lines, top_department::INTEGER AS top_department,
       department_lines, tied::INTEGER AS tied_departments
FROM ta JOIN td USING (user_id) JOIN tie USING (user_id)
"""


def run_target_user_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leakage check: users with both a train and a test order; orders listed twice with different content."""
    raw = read_table(spark, data_dir, "baskets").distinct()
    both = raw.groupBy("user_id").agg(
        F.count_if(F.col("eval_set") == "train").alias("tr"), F.count_if(F.col("eval_set") == "test").alias("te"))
    both = both.filter((F.col("tr") > 0) & (F.col("te") > 0)).select(
        F.lit("user_in_both").alias("kind"), F.col("user_id").alias("id"))
    dup = raw.groupBy("order_id").count().filter(F.col("count") > 1).select(
        F.lit("conflicting_order").alias("kind"), F.col("order_id").alias("id"))
    return both.unionByName(dup)


TARGET_USER_OVERLAP_SQL = """
WITH r AS (SELECT DISTINCT * FROM baskets)
SELECT 'user_in_both' AS kind, user_id AS id FROM r GROUP BY user_id
HAVING count(*) FILTER (WHERE eval_set = 'train') > 0 AND count(*) FILTER (WHERE eval_set = 'test') > 0
UNION ALL
SELECT 'conflicting_order', order_id FROM r GROUP BY order_id HAVING count(*) > 1
"""


def run_order_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders by weekday and hour of day with their share of all distinct orders."""
    orders = B.distinct_orders(read_table(spark, data_dir, "baskets"))
    counts = orders.groupBy("order_dow", "order_hour_of_day").agg(F.count(F.lit(1)).alias("orders"))
    # At most 256 x 256 cells, so the share's total runs over the aggregate, not the orders.
    total = F.sum("orders").over(Window.partitionBy())
    return counts.select("order_dow", "order_hour_of_day", "orders", (F.col("orders") / total).alias("share"))


ORDER_TIME_PROFILE_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_dow, order_hour_of_day FROM baskets)
SELECT order_dow, order_hour_of_day, count(*) AS orders, count(*) / (SELECT count(*) FROM o)::DOUBLE AS share
FROM o GROUP BY 1, 2
"""


def run_department_cumulative_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments ranked by prior-order lines with share and cumulative share bounds.

    The ranking window runs over the aggregated table (one row per department), never the lines.
    """
    _, _, hist = _inputs(spark, data_dir)
    known = hist.join(read_table(spark, data_dir, "products", ["product_id", "department_id"]), "product_id")
    d = known.groupBy("department_id").agg(F.count(F.lit(1)).alias("lines"))
    w = Window.orderBy(F.desc("lines"), "department_id")
    total = F.sum("lines").over(Window.partitionBy())
    d = d.withColumn("share", F.col("lines") / total).withColumn("rank", F.row_number().over(w))
    d = d.withColumn("cum_low", F.coalesce(F.sum("share").over(w.rowsBetween(Window.unboundedPreceding, -1)),
                                           F.lit(0.0)))
    names = read_table(spark, data_dir, "departments").dropDuplicates(["department_id"])
    return d.join(F.broadcast(names), "department_id", "left").select(
        "department_id", "department", "lines", "share", F.col("rank").cast("int"), "cum_low",
        (F.col("cum_low") + F.col("share")).alias("cum_high"))


DEPARTMENT_CUMULATIVE_SHARE_SQL = HISTORY_CTE + """,
d AS (SELECT p.department_id, count(*) AS lines FROM h JOIN products p USING (product_id) GROUP BY 1),
s AS (SELECT *, lines / sum(lines) OVER ()::DOUBLE AS share,
             row_number() OVER (ORDER BY lines DESC, department_id) AS rank FROM d)
SELECT s.department_id, dn.department, lines, share, rank::INTEGER AS rank,
       coalesce(sum(share) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS cum_low,
       coalesce(sum(share) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) + share
           AS cum_high
FROM s LEFT JOIN departments dn USING (department_id)
"""


def run_top_products_per_department(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most purchased products of each department by prior-order lines."""
    _, _, hist = _inputs(spark, data_dir)
    prods = read_table(spark, data_dir, "products", ["product_id", "product_name", "department_id"])
    c = hist.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    c = c.join(prods, "product_id")
    top = top_k_per_group(c, ["department_id"], [F.desc("lines"), F.asc("product_id")], k)
    return top.select("department_id", F.col("rank").cast("int"), "product_id",
                      F.trim("product_name").alias("product_name"), F.col("lines").cast("long"))


TOP_PRODUCTS_PER_DEPARTMENT_SQL = HISTORY_CTE + """,
c AS (SELECT product_id, count(*) AS lines FROM h GROUP BY 1),
r AS (SELECT p.department_id, c.product_id, trim(p.product_name) AS product_name, c.lines,
             row_number() OVER (PARTITION BY p.department_id ORDER BY c.lines DESC, c.product_id) AS rank
      FROM c JOIN products p USING (product_id))
SELECT department_id, rank::INTEGER AS rank, product_id, product_name, lines FROM r WHERE rank <= 10
"""


