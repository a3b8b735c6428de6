"""Which next orders will repeat none of the user's earlier products.

Such an order is best predicted as 'None'. Multiplying the chances of single products assumes that
they are independent, which they are not; a model of the whole order sees the user's habits as well.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureforge.functions.columns import hash_bucket
from featureforge.operators import baskets as B
from featureforge.operators import learners as L
from featureforge.operators import metrics as M
from featureforge.plans.baskets import USER_FOLD_SEED
from featureforge.plans.claims import publish_csv
from featureforge.session import run_path
from featureforge.sources.tables import read_table

FOLDS = 5
KEYS = ["order_id", "user_id", "eval_set", "fold", "is_none", "product_estimate"]
#: Names both classes, so that a fold without any such order can be fitted too.
CLASSES = {"ml_attr": {"type": "nominal", "name": "label", "vals": ["0", "1"]}}


def order_features(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per target order with candidates: ``KEYS``, then what is known before the order is filled."""
    hist = B.history(orders, lines)
    rate = F.col("order_rate")
    found = B.reorder_candidates(orders, lines, hist).groupBy("order_id", "user_id", "eval_set").agg(
        F.max("label").alias("hit"), F.product(1 - rate).alias("product_estimate"),
        F.count(F.lit(1)).cast("double").alias("products"), F.sum(rate).alias("expected_products"),
        F.max(rate).alias("highest_rate"), F.avg(rate).alias("mean_rate"),
        F.avg(F.col("orders_since_last").cast("double")).alias("mean_orders_since"),
        F.count_if(F.col("orders_since_last") == 0).cast("double").alias("products_of_last_order"),
        F.max("user_orders").cast("double").alias("user_orders"), F.max("target_gap").cast("double").alias("gap"))
    # Earlier orders that repeated nothing; the first order of a user cannot repeat anything.
    earlier = hist.filter("order_number > 1").groupBy("user_id", "order_id").agg(F.max("reordered").alias("repeats")).groupBy(
        "user_id").agg(F.avg(1.0 - F.col("repeats")).alias("none_share"))
    when = orders.select("order_id", F.col("order_dow").cast("double").alias("weekday"), F.col("order_hour_of_day").cast("double").alias("hour"))
    train = F.col("eval_set") == "train"
    return found.join(earlier, "user_id", "left").join(when, "order_id").withColumns({
        "fold": F.when(train, hash_bucket(USER_FOLD_SEED, FOLDS, "user_id")),
        "is_none": F.when(train, 1 - F.col("hit").cast("int")),
        "product_estimate": F.least(F.greatest("product_estimate", F.lit(0.0)), F.lit(1.0)),
        "estimate": F.col("product_estimate"),
        **{c: F.coalesce(c, F.lit(-1.0)) for c in ("none_share", "gap")},
    }).drop("hit")


def run_none_order_model(spark: SparkSession, data_dir: str, trees: int = 60, depth: int = 6) -> DataFrame:
    """Chance that each target order repeats none of the user's products, beside the product of single chances.

    Train orders are scored by a forest fitted without their fold of users, test orders by the mean of
    the five forests. A run writes its features, ``report`` (AUC and log loss of both estimates on train
    orders) and a headed CSV ``order_id,probability`` of the test orders.
    """
    folder = run_path(spark, "none_order_model")
    orders, lines = B.distinct_tables(read_table(spark, data_dir, "baskets"), read_table(spark, data_dir, "basket_lines"))
    order_features(orders, lines).write.parquet(f"{folder}/features")
    table = spark.read.parquet(f"{folder}/features")
    features = L.imputed_vector([c for c in table.columns if c not in KEYS])
    train = table.filter("eval_set = 'train'").withColumn("label", F.col("is_none").cast("double").alias("label", metadata=CLASSES))

    def scored(fold: int) -> DataFrame:
        forest = RandomForestClassifier(featuresCol="x", numTrees=trees, maxDepth=depth, minInstancesPerNode=5, seed=fold)
        model = Pipeline(stages=[*features, forest]).fit(train.filter(F.col("fold") != fold))
        return model.transform(table.filter((F.col("fold") == fold) | F.col("fold").isNull())).select(
            *KEYS, L.positive_probability().alias("probability"))

    scores = L.union_all(L.fit_in_parallel([lambda k=k: scored(k) for k in range(FOLDS)]))
    scores.groupBy(*KEYS).agg(F.avg("probability").alias("probability")).write.parquet(f"{folder}/scores")
    result = spark.read.parquet(f"{folder}/scores").select(*KEYS, "probability")

    both = result.filter("eval_set = 'train'").select("is_none", F.expr(
        "stack(2, 'probability', probability, 'product_estimate', product_estimate) as (estimate, p)"))
    M.auc_table(both, ["estimate"], "is_none", "p").join(
        M.log_loss(both, ["estimate"], "is_none", "p").drop("rows"), "estimate").write.parquet(f"{folder}/report")
    publish_csv(spark, result.filter("eval_set = 'test'").select("order_id", "probability"), folder)
    return result.select(F.col("order_id").cast("long"), F.col("user_id").cast("long"), *KEYS[2:], "probability")


#: Everything but the model's own probability.
NONE_ORDERS_SQL = """
WITH o AS (SELECT * FROM baskets QUALIFY row_number() OVER (PARTITION BY order_id) = 1),
l AS (SELECT * FROM basket_lines QUALIFY row_number() OVER (PARTITION BY order_id, product_id) = 1),
n AS (SELECT user_id, count(*) AS orders FROM o WHERE eval_set = 'prior' GROUP BY 1),
c AS (SELECT user_id, product_id, count(*) AS times FROM l JOIN o USING (order_id) WHERE eval_set = 'prior' GROUP BY 1, 2),
t AS (SELECT o.order_id, o.user_id, o.eval_set, 1 - times / orders AS missed, coalesce(l.reordered, 0) AS hit
      FROM o JOIN c USING (user_id) JOIN n USING (user_id)
      LEFT JOIN l ON l.order_id = o.order_id AND l.product_id = c.product_id WHERE o.eval_set IN ('train', 'test'))
SELECT order_id, user_id, eval_set,
       CASE WHEN eval_set = 'train' THEN
         floor(('0x' || substr(md5('17:' || user_id::VARCHAR), 1, 8))::UBIGINT::DOUBLE / 4294967296.0 * 5)::INTEGER END AS fold,
       CASE WHEN eval_set = 'train' THEN 1 - max(hit)::INTEGER END AS is_none, product(missed) AS product_estimate
FROM t GROUP BY 1, 2, 3
"""
