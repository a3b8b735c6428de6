"""Next-basket analytics: purchase history, reorder features, candidates and basket choice.

Shapes and shuffles
-------------------
* Orders are de-duplicated by ``order_id`` and lines by ``(order_id, product_id)`` after a
  hash repartition on ``order_id``; both sides of the history join are then partitioned the
  same way, so the join adds no exchange.
* Product-level measures are two-level aggregates: first by ``(user_id, product_id)`` (which
  spreads a hot product over many tasks), then by product with map-side partial aggregation.
* Per-user windows are bounded: ``order_number`` is a smallint, so a user holds at most 32,767
  orders, and a (user, product) pair at most that many lines.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureforge.functions.columns import safe_div, space_joined_ids

ORDER_COLS = ["order_id", "user_id", "eval_set", "order_number", "order_dow", "order_hour_of_day",
              "days_since_prior_order"]
LINE_COLS = ["order_id", "product_id", "add_to_cart_order", "reordered"]


#: Most order lines that one task should hold while it removes re-deliveries and joins orders.
LINES_PER_TASK = 1 << 20
#: Into more parts than this, Spark sorts what a task has read in memory before it deals the rows out.
UNSORTED_PARTS = 200


def order_parts(lines: DataFrame) -> int | None:
    """Into how many parts to cut orders and their lines, or None where the session's own number will do.

    A fixed number of parts would let the memory of a task grow with the table. Few lines are left to
    adaptive execution, which spreads them over all cores and no further. Tasks hold up to four times as many
    lines where that keeps the parts few enough to be dealt out unsorted.
    """
    count = lines.count()
    parts = -(-count // LINES_PER_TASK)
    if parts > UNSORTED_PARTS:
        parts = max(UNSORTED_PARTS, -(-count // (4 * LINES_PER_TASK)))
    return parts if parts > lines.sparkSession.sparkContext.defaultParallelism else None


def _by_order(rows: DataFrame, parts: int | None) -> DataFrame:
    return rows.repartition(parts, "order_id") if parts else rows.repartition("order_id")


def distinct_orders(baskets: DataFrame, parts: int | None = None) -> DataFrame:
    """One row per order_id: re-deliveries are exact copies, so a distinct removes them.

    Partitioning by order_id first serves both the distinct (its keys include order_id) and the
    join of lines to orders, so the orders are shuffled once.
    """
    return _by_order(baskets.select(*ORDER_COLS), parts).distinct()


def distinct_lines(lines: DataFrame, parts: int | None = None) -> DataFrame:
    """One row per (order_id, product_id), hash-partitioned by order_id for the history join."""
    return _by_order(lines.select(*LINE_COLS), parts).distinct()


def distinct_tables(baskets: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct orders and distinct lines, cut alike so that their join needs no further shuffle."""
    parts = order_parts(lines)
    return distinct_orders(baskets, parts), distinct_lines(lines, parts)


def prior_orders(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col("eval_set") == "prior")


def history(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of prior orders with the order's user and timing columns."""
    return lines.join(prior_orders(orders).drop("eval_set"), "order_id")


def product_reorder_features(hist: DataFrame) -> DataFrame:
    """Per product: purchases, reorders, first/second-time buyers and derived probabilities."""
    per_pair = hist.groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("reordered").alias("r"),
        F.sum("add_to_cart_order").alias("cart"),
        F.count_if(F.col("add_to_cart_order") == 1).alias("first_in_cart"),
        F.sum("order_hour_of_day").alias("hour"),
        F.sum("order_dow").alias("dow"),
    )
    agg = per_pair.groupBy("product_id").agg(
        F.sum("n").alias("purchases"),
        F.sum("r").cast("long").alias("reorders"),
        F.count(F.lit(1)).alias("first_buyers"),
        F.count_if(F.col("n") >= 2).alias("second_buyers"),
        F.sum("cart").alias("cart"),
        F.sum("first_in_cart").alias("fic"),
        F.sum("hour").alias("hour"),
        F.sum("dow").alias("dow"),
    )
    return agg.select(
        "product_id",
        F.col("purchases").cast("long").alias("purchases"),
        "reorders",
        F.col("first_buyers").cast("long").alias("first_buyers"),
        F.col("second_buyers").cast("long").alias("second_buyers"),
        safe_div("second_buyers", "first_buyers").alias("reorder_prob"),
        safe_div("reorders", "purchases").alias("reorder_ratio"),
        (F.lit(1.0) + safe_div("reorders", "first_buyers")).alias("reorder_times"),
        safe_div("cart", "purchases").alias("mean_cart_position"),
        safe_div("fic", "purchases").alias("first_in_cart_rate"),
        safe_div("hour", "purchases").alias("mean_hour"),
        safe_div("dow", "purchases").alias("mean_dow"),
    )


def product_reach(hist: DataFrame) -> DataFrame:
    """Per product: distinct buyers, repeat buyers (2+ orders) and their share."""
    per_pair = hist.groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("n"))
    agg = per_pair.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("n") >= 2).alias("repeat_buyers")
    )
    return agg.select(
        "product_id",
        F.col("buyers").cast("long").alias("buyers"),
        F.col("repeat_buyers").cast("long").alias("repeat_buyers"),
        safe_div("repeat_buyers", "buyers").alias("repeat_share"),
    )


def category_reorder_features(hist: DataFrame, products: DataFrame, aisles: DataFrame,
                              departments: DataFrame) -> DataFrame:
    """Product reorder measures rolled up to aisle and department level.

    A user's purchases within a category are numbered by (order_number, product_id); the first
    and second purchase define first- and second-time buyers of the category.
    """
    known = hist.join(products.select("product_id", "aisle_id", "department_id"), "product_id")
    levels = known.select(
        "user_id", "reordered",
        F.array(
            F.struct(F.lit("aisle").alias("level"), F.col("aisle_id").alias("category_id")),
            F.struct(F.lit("department").alias("level"), F.col("department_id").alias("category_id")),
        ).alias("cats"),
    ).select("user_id", "reordered", F.explode("cats").alias("c")).select(
        "user_id", "reordered", "c.level", "c.category_id"
    )
    per_user = levels.groupBy("level", "category_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("reordered").alias("r")
    )
    agg = per_user.groupBy("level", "category_id").agg(
        F.sum("n").cast("long").alias("purchases"),
        F.sum("r").cast("long").alias("reorders"),
        F.count(F.lit(1)).cast("long").alias("buyers"),
        F.count_if(F.col("n") >= 2).cast("long").alias("second_buyers"),
    )
    names = aisles.select(F.lit("aisle").alias("level"), F.col("aisle_id").alias("category_id"),
                          F.col("aisle").alias("name")).unionByName(
        departments.select(F.lit("department").alias("level"), F.col("department_id").alias("category_id"),
                           F.col("department").alias("name"))
    ).dropDuplicates(["level", "category_id"])
    out = agg.join(F.broadcast(names), ["level", "category_id"], "left")
    return out.select(
        "level", F.col("category_id").cast("int"), "name", "purchases", "reorders",
        safe_div("reorders", "purchases").alias("reorder_ratio"),
        "buyers", F.col("buyers").alias("first_buyers"), "second_buyers",
        safe_div("second_buyers", "buyers").alias("reorder_prob"),
    )


def user_order_features(orders: DataFrame, hist: DataFrame) -> DataFrame:
    """Per user: order-grain timing statistics plus item, basket and reorder statistics."""
    po = prior_orders(orders)
    o = po.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.max("order_number").cast("int").alias("max_order_number"),
        F.sum("days_since_prior_order").cast("double").alias("sum_gap"),
        F.avg("days_since_prior_order").alias("mean_gap"),
        F.stddev_samp("days_since_prior_order").alias("std_gap"),
        F.avg("order_dow").alias("mean_dow"),
        F.avg("order_hour_of_day").alias("mean_hour"),
        F.stddev_samp("order_hour_of_day").alias("std_hour"),
    )
    i = hist.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("product_id").alias("distinct_items"),
        F.sum(F.when(F.col("order_number") > 1, F.col("reordered"))).alias("re_after_first"),
        F.count_if(F.col("order_number") > 1).alias("lines_after_first"),
    )
    out = o.join(i, "user_id", "left")
    return out.select(
        "user_id", F.col("orders").cast("long"), "max_order_number", "sum_gap", "mean_gap", "std_gap",
        "mean_dow", "mean_hour", "std_hour",
        F.coalesce("items", F.lit(0)).cast("long").alias("items"),
        F.coalesce("distinct_items", F.lit(0)).cast("long").alias("distinct_items"),
        (F.coalesce("items", F.lit(0)) / F.col("orders")).alias("mean_basket"),
        safe_div("re_after_first", "lines_after_first").alias("reorder_ratio"),
    )


def user_prior_counts(orders: DataFrame, hist: DataFrame) -> DataFrame:
    """Per user with a prior order: N = prior orders and user_items = prior lines."""
    n = prior_orders(orders).groupBy("user_id").agg(F.count(F.lit(1)).alias("user_orders"))
    items = hist.groupBy("user_id").agg(F.count(F.lit(1)).alias("user_items"))
    return n.join(items, "user_id", "left").fillna(0, ["user_items"])


def user_product_features(orders: DataFrame, hist: DataFrame) -> DataFrame:
    """Per (user, product) bought before: counts, first/last order, rates, recency, cart position."""
    up = hist.groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("order_number").cast("int").alias("first_order"),
        F.max("order_number").cast("int").alias("last_order"),
        F.sum("reordered").alias("r"),
        F.avg("add_to_cart_order").alias("mean_cart_position"),
        F.avg("order_hour_of_day").alias("mean_hour"),
        F.avg("order_dow").alias("mean_dow"),
    )
    n = prior_orders(orders).groupBy("user_id").agg(F.count(F.lit(1)).alias("user_orders"))
    # The user's item total from the aggregated pairs (a user's group is their distinct products),
    # so the line history is read and aggregated once.
    up = up.withColumn("user_items", F.sum("n").over(Window.partitionBy("user_id")))
    out = up.join(n, "user_id")
    return out.select(
        "user_id", "product_id", F.col("n").cast("long").alias("n"), "first_order", "last_order",
        safe_div("n", "user_orders").alias("order_rate"),
        (F.col("user_orders") - F.col("last_order")).cast("int").alias("orders_since_last"),
        safe_div("n", F.col("user_orders") - F.col("first_order") + 1).alias("rate_since_first"),
        safe_div("r", "n").alias("reorder_share"),
        safe_div("n", "user_items").alias("item_share"),
        "mean_cart_position", "mean_hour", "mean_dow",
    )


def user_category_features(orders: DataFrame, hist: DataFrame, products: DataFrame,
                           level: str = "aisle_id") -> DataFrame:
    """Per user and category (aisle or department): items, reorders, shares and timing."""
    known = hist.join(products.select("product_id", level), "product_id")
    agg = known.groupBy("user_id", level).agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("reordered").cast("long").alias("reorders"),
        F.count_distinct("order_id").alias("orders"),
        F.avg("add_to_cart_order").alias("mean_cart_position"),
        F.avg("order_hour_of_day").alias("mean_hour"),
        F.avg("order_dow").alias("mean_dow"),
        F.max("order_number").cast("int").alias("last_order_number"),
    )
    n = prior_orders(orders).groupBy("user_id").agg(F.count(F.lit(1)).alias("user_orders"))
    out = agg.join(n, "user_id")
    return out.select(
        "user_id", F.col(level).cast("int"), F.col("items").cast("long"), "reorders",
        safe_div("reorders", "items").alias("reorder_rate"),
        F.col("orders").cast("long"), safe_div("orders", "user_orders").alias("order_share"),
        "mean_cart_position", "mean_hour", "mean_dow", "last_order_number",
    )


def cart_position_features(hist: DataFrame) -> DataFrame:
    """Per (user, product): mean and exact median of distance from cart end and relative position."""
    size = Window.partitionBy("order_id")
    lines = hist.withColumn("size", F.count(F.lit(1)).over(size))
    lines = lines.withColumn("from_end", (F.col("size") - F.col("add_to_cart_order")).cast("double"))
    lines = lines.withColumn("relative", F.col("add_to_cart_order") / F.col("size"))
    return lines.groupBy("user_id", "product_id").agg(
        F.avg("from_end").alias("mean_from_end"),
        F.median("from_end").alias("median_from_end"),
        F.avg("relative").alias("mean_relative"),
        F.median("relative").alias("median_relative"),
    )


def repeat_purchase_gap(orders: DataFrame, hist: DataFrame) -> DataFrame:
    """Per purchase: occurrence number, days since the user last bought it, running item count.

    Each user's clock starts at day 0 on the first order and adds each later order's gap (a
    missing gap adds 0). Order-level clocks and running item counts are computed on the order
    table and joined to the lines, so the line-level window only numbers a (user, product).
    """
    po = prior_orders(orders)
    items = hist.groupBy("order_id").agg(F.count(F.lit(1)).alias("k"))
    wo = Window.partitionBy("user_id").orderBy("order_number", "order_id")
    run = wo.rowsBetween(Window.unboundedPreceding, 0)
    o = po.join(items, "order_id", "left").withColumn("k", F.coalesce("k", F.lit(0)))
    o = o.withColumn("_first", F.row_number().over(wo) == 1)
    o = o.withColumn("step", F.when(F.col("_first"), F.lit(0.0)).otherwise(
        F.coalesce(F.col("days_since_prior_order").cast("double"), F.lit(0.0))))
    o = o.select("order_id", F.sum("step").over(run).alias("clock_days"),
                 F.sum("k").over(run).cast("long").alias("running_items"))
    lines = hist.select("order_id", "product_id", "user_id", "order_number").join(o, "order_id")
    wp = Window.partitionBy("user_id", "product_id").orderBy("order_number", "order_id")
    return lines.select(
        "order_id", "product_id", "user_id", "order_number", "clock_days",
        F.row_number().over(wp).alias("occurrence"),
        (F.col("clock_days") - F.lag("clock_days").over(wp)).alias("gap_days"),
        "running_items",
    )


def target_orders(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col("eval_set").isin("train", "test")).select(
        "order_id", "user_id", "eval_set", F.col("days_since_prior_order").alias("target_gap")
    )


def candidates(orders: DataFrame, hist: DataFrame) -> DataFrame:
    """One row per (target order, previously bought product) with what the history says about it."""
    up = hist.groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("order_number").alias("last_order")
    )
    n = prior_orders(orders).groupBy("user_id").agg(F.count(F.lit(1)).alias("user_orders"))
    return up.join(n, "user_id").join(target_orders(orders), "user_id").select(
        "order_id", "user_id", "product_id", "eval_set",
        F.col("n").cast("long").alias("n"),
        safe_div("n", "user_orders").alias("order_rate"),
        (F.col("user_orders") - F.col("last_order")).cast("int").alias("orders_since_last"),
        F.col("user_orders").cast("long").alias("user_orders"),
        F.col("target_gap").cast("float").alias("target_gap"),
    )


def reorder_candidates(orders: DataFrame, lines: DataFrame, hist: DataFrame) -> DataFrame:
    """The candidates with their reorder label.

    label is 1 when the (train) target order holds the product with reordered 1, 0 otherwise on
    train orders and NULL on test orders.
    """
    truth = lines.filter(F.col("reordered") == 1).select("order_id", "product_id", F.lit(1).alias("_hit"))
    cand = candidates(orders, hist)
    label = F.when(F.col("eval_set") == "train", F.coalesce("_hit", F.lit(0))).cast("tinyint").alias("label")
    return cand.join(truth, ["order_id", "product_id"], "left").select(*cand.columns[:4], label, *cand.columns[4:])


def truth_baskets(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """For each train order: array of products with reordered 1 (empty array if none)."""
    tr = orders.filter(F.col("eval_set") == "train").select("order_id")
    hits = lines.filter(F.col("reordered") == 1).groupBy("order_id").agg(
        F.collect_set("product_id").alias("truth_ids"))
    return tr.join(hits, "order_id", "left").select(
        "order_id", F.coalesce("truth_ids", F.array().cast("array<bigint>")).alias("truth_ids"))


def basket_text(ids: F.Column) -> F.Column:
    """Ascending ids joined by spaces, or 'None' when the basket is empty."""
    return F.when(F.size(ids) > 0, space_joined_ids(ids)).otherwise(F.lit("None"))


def baskets_by_threshold(orders: DataFrame, lines: DataFrame, cand: DataFrame, t: float) -> DataFrame:
    """Per target order of a user with prior orders: ids scoring above t, and the truth basket."""
    users = prior_orders(orders).select("user_id").distinct()
    tgt = target_orders(orders).join(users, "user_id", "left_semi")
    picked = cand.groupBy("order_id").agg(
        F.collect_list(F.when(F.col("order_rate") > F.lit(t), F.col("product_id"))).alias("ids"))
    out = tgt.join(picked, "order_id", "left").join(truth_baskets(orders, lines), "order_id", "left")
    return out.select(
        "order_id", "eval_set",
        basket_text(F.coalesce("ids", F.array().cast("array<bigint>"))).alias("products"),
        F.when(F.col("eval_set") == "train", basket_text(F.col("truth_ids"))).alias("truth"),
    )


def set_f1(pred: F.Column, truth: F.Column) -> F.Column:
    """F1 of two token sets given as arrays of strings (``'None'`` is an ordinary token)."""
    inter = F.size(F.array_intersect(pred, truth))
    return (2.0 * inter) / (F.size(pred) + F.size(truth))


def mean_set_f1(baskets: DataFrame, pred_col: str = "products", truth_col: str = "truth") -> DataFrame:
    """Mean per-order F1 of space-separated predicted and true baskets."""
    p = F.array_distinct(F.split(F.col(pred_col), " "))
    t = F.array_distinct(F.split(F.col(truth_col), " "))
    return baskets.select(set_f1(p, t).alias("f1")).agg(F.avg("f1").alias("mean_f1"))


def threshold_sweep(orders: DataFrame, lines: DataFrame, cand: DataFrame, thresholds: list[float]) -> DataFrame:
    """Mean per-order F1 and mean basket size at each threshold, without building baskets.

    One pass over the candidates counts, per order, the predicted items and true positives of every
    threshold; an empty prediction or truth stands for the single token 'None'.
    """
    users = prior_orders(orders).select("user_id").distinct()
    tr = target_orders(orders).filter(F.col("eval_set") == "train").join(users, "user_id", "left_semi")
    truth = truth_baskets(orders, lines).select("order_id", F.size("truth_ids").alias("tsize"))
    over = [F.col("order_rate") > float(t) for t in thresholds]
    counts = [F.struct(F.count_if(hit).alias("p"), F.count_if(hit & (F.col("label") == 1)).alias("tp")) for hit in over]
    per = cand.filter(F.col("eval_set") == "train").groupBy("order_id").agg(*[c.alias(f"c{i}") for i, c in enumerate(counts)])
    per = tr.select("order_id").join(per, "order_id", "left").join(truth, "order_id", "left")
    means = []
    for i, t in enumerate(thresholds):
        p, tp = (F.coalesce(F.col(f"c{i}")[name], F.lit(0)) for name in ("p", "tp"))
        f1 = (F.when((p == 0) & (F.col("tsize") == 0), 1.0).when((p == 0) | (F.col("tsize") == 0), 0.0)
              .otherwise(2.0 * tp / (p + F.col("tsize"))))
        means.append(F.struct(F.lit(float(t)).alias("threshold"), F.avg(f1).alias("mean_f1"),
                              F.avg(F.greatest(p, F.lit(1))).cast("double").alias("mean_size")).alias(f"t{i}"))
    found = per.agg(F.count(F.lit(1)).alias("orders"), *means).filter("orders > 0")
    return found.select(F.inline(F.array(*[f"t{i}" for i in range(len(thresholds))])))


_F1_RESULT = T.StructType([
    T.StructField("k", T.IntegerType()),
    T.StructField("with_none", T.BooleanType()),
    T.StructField("expected_f1", T.DoubleType()),
])


def best_expected_f1(probs, none_alone: bool = False) -> tuple[int, bool, float]:
    """Top-k size and None flag maximising expected F1 for independent probabilities.

    ``probs`` must be sorted in descending order. Let A be the hits among the k chosen items and
    B the hits among the rest. The expected F1 is sum_a P(A=a) * 2a * E[1/(k + c + a + B)] with
    c = 1 when 'None' is added, plus P(no hit) * 2/(k+2) in that case. With ``none_alone``, 'None'
    is never added to items. P(A=a) is built forward,
    E[1/(m + B)] backward (B gains one Bernoulli per step), which is O(n^2) overall.
    """
    p = np.asarray(probs, dtype=float)
    n = len(p)
    p_none = float(np.prod(1.0 - p)) if n else 1.0
    prefix = [np.array([1.0])]
    for j in range(n):
        prev = prefix[-1]
        nxt = np.zeros(j + 2)
        nxt[:-1] += prev * (1.0 - p[j])
        nxt[1:] += prev * p[j]
        prefix.append(nxt)
    size = 2 * n + 3
    m = np.arange(size, dtype=float)
    g = np.zeros(size)
    g[1:] = 1.0 / m[1:]
    results = {}
    for k in range(n, -1, -1):
        dist = prefix[k]
        a = np.arange(k + 1)
        w = 2.0 * a * dist
        e_plain = float(np.dot(w[1:], g[k + a[1:]])) if k >= 1 else None
        e_none = float(np.dot(w[1:], g[k + 1 + a[1:]])) if k >= 1 else 0.0
        e_none += p_none * 2.0 / (k + 2)
        results[k] = (e_plain, e_none)
        if k >= 1:
            pk = p[k - 1]
            g[:-1] = pk * g[1:] + (1.0 - pk) * g[:-1]
    # Preference on ties: with 'None' first, then the smaller k.
    options = [(k, True, results[k][1]) for k in range(1 if none_alone else n + 1)]
    options += [(k, False, results[k][0]) for k in range(1, n + 1)]
    top = max(v for _, _, v in options)
    for k, with_none, v in options:
        if v >= top - 1e-12:
            return k, with_none, v
    return 0, True, results[0][1]


def expected_f1_choice(scored: DataFrame, score_col: str = "order_rate", none_alone: bool = False) -> DataFrame:
    """Per order: the chosen products, k, None flag and expected F1 (Arrow-batched step).

    Candidates of one order are gathered, sorted by (score desc, product_id asc) and passed to
    :func:`best_expected_f1` inside a vectorised UDF; orders are spread over tasks by order_id.
    """
    @F.pandas_udf(_F1_RESULT)
    def choose(ps: pd.Series) -> pd.DataFrame:
        rows = [best_expected_f1(list(x), none_alone) for x in ps]
        return pd.DataFrame(rows, columns=["k", "with_none", "expected_f1"])

    # The per-order search is CPU-bound Python on little data: a fixed partition count keeps it
    # spread over tasks (AQE would coalesce the small grouped input into very few).
    parts = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = scored.repartition(parts, "order_id").groupBy("order_id").agg(
        F.sort_array(F.collect_list(F.struct((-F.col(score_col)).alias("neg"), F.col("product_id").alias("pid"))))
        .alias("ranked"))
    probs = F.transform("ranked", lambda s: -s["neg"])
    chosen = grouped.withColumn("r", choose(probs))
    ids = F.slice(F.transform("ranked", lambda s: s["pid"]), 1, F.greatest(F.col("r.k"), F.lit(1)))
    ids = F.when(F.col("r.k") > 0, ids).otherwise(F.array().cast("array<bigint>"))
    text = F.concat_ws(" ", F.when(F.col("r.k") > 0, space_joined_ids(ids)),
                       F.when(F.col("r.with_none"), F.lit("None")))
    return chosen.select("order_id", text.alias("products"), F.col("r.k").alias("k"),
                         F.col("r.with_none").alias("with_none"), F.col("r.expected_f1").alias("expected_f1"))
