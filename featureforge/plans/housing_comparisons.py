"""Price models compared on later sales: target forms, feature subsets, and a chain of models.

All jobs share one table of features with the time-ordered split of the labelled sales. It is written
once per run, so that every fit reads the same rows. Prices of validation rows are used only to
measure errors. Fits that don't depend on each other run side by side.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureforge.functions.parsing import inverse_target, transform_target
from featureforge.operators import learners as L
from featureforge.operators import metrics as M
from featureforge.plans.claims import publish_csv
from featureforge.plans.housing import run_housing_time_split
from featureforge.plans.housing_models import prediction_features
from featureforge.session import run_path
from featureforge.sources.tables import read_table

# How the price target may be stated; "gap" is the distance of the unit price from the district's.
TARGET_FORMS = {"price": None, "log": "log1p", "root": "sqrt", "gap": None}
TOP_FEATURES = 30
LEADING_SHARE = 0.8
# Least split counts of the first two tiers of features; the third takes the rest.
TIERS = (80, 30)
BOOSTED_SHARE = 0.75
# Predicted log prices are kept within these bounds, so prices stay positive and finite.
LOG_PRICE_BOUNDS = (0.01, 30.0)


def price_table(spark: SparkSession, data_dir: str, base: str) -> tuple[DataFrame, list[str]]:
    """Features of all sales with ``price_doc``, ``sub_area`` and ``split`` (NULL without a price), written to ``base``."""
    features, cols = prediction_features(spark, data_dir)
    sales = read_table(spark, data_dir, "dwellings", ["id", "price_doc", "sub_area"])
    features.join(sales, "id").join(run_housing_time_split(spark, data_dir).select("id", "split"), "id", "left").write.parquet(f"{base}/features")
    return spark.read.parquet(f"{base}/features"), cols


def _boosted(cols: list[str], target: str, rounds: int) -> Pipeline:
    return Pipeline(stages=L.imputed_vector(cols) + [
        GBTRegressor(featuresCol="x", labelCol=target, maxIter=rounds, maxDepth=5, stepSize=0.1, seed=9)])


def _errors(scored: DataFrame, group: str) -> DataFrame:
    """Errors of price ``p`` against ``price_doc`` per group."""
    return M.regression_metrics(scored, "price_doc", "p", [group]).join(
        M.rmsle(scored, "price_doc", "p", [group]).select(group, "rmsle"), group)


def with_unit_prices(sales: DataFrame) -> DataFrame:
    """``size`` and ``base`` of every sale: its area, and the mean unit price of training sales in its district.

    A missing area counts as the mean of the training sales, a district without any has their overall mean.
    """
    train = sales.filter(F.col("split") == "train")
    mean_size = train.agg(F.avg("full_sq")).first()[0]
    sized = sales.withColumn("size", F.coalesce("full_sq", F.lit(mean_size)))
    unit = sized.filter(F.col("split") == "train").select("sub_area", (F.col("price_doc") / F.col("size")).alias("unit"))
    overall = unit.agg(F.avg("unit")).first()[0]
    return sized.join(unit.groupBy("sub_area").agg(F.avg("unit").alias("district")), "sub_area", "left").withColumn(
        "base", F.coalesce("district", F.lit(overall))).drop("district")


def run_house_price_target_forms(spark: SparkSession, data_dir: str, rounds: int = 60) -> DataFrame:
    """Validation errors in price units of the same boosted model fitted to four forms of the price."""
    sales, cols = price_table(spark, data_dir, run_path(spark, "house_price_target_forms"))
    sales = with_unit_prices(sales.filter(F.col("price_doc").isNotNull()))
    sales = sales.withColumns({f"to_{form}": transform_target("price_doc", kind) for form, kind in TARGET_FORMS.items() if kind} | {
        "to_price": F.col("price_doc"), "to_gap": F.col("price_doc") / F.col("size") - F.col("base")})
    back = {form: inverse_target("prediction", kind) for form, kind in TARGET_FORMS.items() if kind} | {
        "price": F.col("prediction"), "gap": (F.col("prediction") + F.col("base")) * F.col("size")}

    def predicted(form: str) -> DataFrame:
        model = _boosted(cols, f"to_{form}", rounds).fit(sales.filter(F.col("split") == "train"))
        return model.transform(sales.filter(F.col("split") == "valid")).select(F.lit(form).alias("form"), "price_doc", back[form].alias("p"))

    scored = L.union_all(L.fit_in_parallel([lambda form=form: predicted(form) for form in TARGET_FORMS]))
    return _errors(scored, "form").select("form", "rows", "rmse", "mae", "mean_error", "r2", "rmsle")


def split_counts(model: PipelineModel, cols: list[str]) -> dict[str, int]:
    """Number of tree nodes that split on each feature of a fitted tree ensemble."""
    found = Counter(re.findall(r"If \(feature (\d+) ", model.stages[-1].toDebugString))
    return {name: found[str(i)] for i, name in enumerate(cols)}


def ranked_subsets(spark: SparkSession, scores: dict[str, int]) -> DataFrame:
    """Seven ways to cut a ranking of features: ``(subset, features, scores)``, best features first."""
    order = Window.orderBy(F.desc("score"), "feature")  # One row per feature.
    total = F.sum("score").over(Window.partitionBy())
    ranked = spark.createDataFrame(list(scores.items()), "feature string, score bigint").select(
        "feature", "score", F.row_number().over(order).alias("rank"), F.avg("score").over(Window.partitionBy()).alias("mean"),
        (F.sum("score").over(order.rowsBetween(Window.unboundedPreceding, 0)) <= LEADING_SHARE * total).alias("leads"))
    high, low = TIERS
    rules = {"all": F.lit(True), "top_30": F.col("rank") <= TOP_FEATURES, "mean": F.col("score") >= F.col("mean"), "share_80": F.col("leads"),
             "tier_1": F.col("score") >= high, "tier_2": (F.col("score") < high) & (F.col("score") >= low), "tier_3": F.col("score") < low}
    chosen = [F.array_sort(F.collect_list(F.when(rule, F.struct("rank", "feature", "score")))).alias(name) for name, rule in rules.items()]
    return ranked.agg(*chosen).unpivot([], list(rules), "subset", "chosen").select(
        "subset", F.transform("chosen", lambda c: c["feature"]).alias("features"), F.transform("chosen", lambda c: c["score"]).alias("scores"))


def run_house_price_feature_subsets(spark: SparkSession, data_dir: str, rounds: int = 60) -> DataFrame:
    """Validation RMSLE of the boosted model on seven subsets of features, cut from its own split counts."""
    sales, cols = price_table(spark, data_dir, run_path(spark, "house_price_feature_subsets"))
    sales = sales.withColumn("log_price", F.log1p("price_doc"))
    train, valid = (sales.filter(F.col("split") == part) for part in ("train", "valid"))
    full = _boosted(cols, "log_price", rounds).fit(train)
    # Seven rows of feature names.
    subsets = ranked_subsets(spark, split_counts(full, cols)).collect()

    def predicted(name: str, features: list[str]) -> DataFrame:
        model = full if name == "all" else _boosted(features, "log_price", rounds).fit(train)
        return model.transform(valid).select(F.lit(name).alias("subset"), "price_doc", F.expm1("prediction").alias("p"))

    scored = L.union_all(L.fit_in_parallel([lambda s=s: predicted(s["subset"], s["features"]) for s in subsets if s["features"]]))
    errors = M.rmsle(scored, "price_doc", "p", ["subset"]).select("subset", "rmsle")
    return spark.createDataFrame(subsets, "subset string, features array<string>, scores array<bigint>").join(errors, "subset", "left")


def _price(log_price: Column) -> Column:
    low, high = LOG_PRICE_BOUNDS
    return F.expm1(F.least(F.greatest(log_price, F.lit(low)), F.lit(high)))


def chained_model(cols: list[str], target: str, rounds: int) -> Pipeline:
    """Linear, boosted and linear again; each model also gets the predictions of those before it."""
    imputer = L.imputed_vector(cols)[0]
    linear = LinearRegression(labelCol=target, regParam=0.001, elasticNetParam=1.0)
    boosted = GBTRegressor(labelCol=target, maxIter=rounds, maxDepth=5, stepSize=0.1, seed=9)
    return Pipeline(stages=[imputer, L.stacking_pipeline([linear, boosted, linear], imputer.getOutputCols())])


def run_stacked_house_price(spark: SparkSession, data_dir: str, rounds: int = 60) -> DataFrame:
    """Prices of unsold dwellings from boosted trees, from a chain of models, and from both together.

    The submission is a headed CSV (id,price_doc) below ``<work>/stacked_house_price/<run>``. ``report`` beside
    it has R2, RMSE and MAE of all three on the validation sales, from models fitted on the training sales.
    """
    base = run_path(spark, "stacked_house_price")
    sales, cols = price_table(spark, data_dir, base)
    sales = sales.withColumn("log_price", F.log1p("price_doc"))

    def predicted(learned: DataFrame, rows: DataFrame) -> DataFrame:
        boosted, chained = L.fit_in_parallel([lambda m=m: m.fit(learned) for m in (
            _boosted(cols, "log_price", rounds), chained_model(cols, "log_price", rounds))])
        first = boosted.transform(rows).select("id", "price_doc", _price(F.col("prediction")).alias("boosted"))
        return first.join(chained.transform(rows).select("id", _price(F.col("stage_2")).alias("chained")), "id").withColumn(
            "blend", BOOSTED_SHARE * F.col("boosted") + (1 - BOOSTED_SHARE) * F.col("chained"))

    known = sales.filter(F.col("price_doc").isNotNull())
    tested, new = L.fit_in_parallel([
        lambda: predicted(known.filter(F.col("split") == "train"), known.filter(F.col("split") == "valid")),
        lambda: predicted(known, sales.filter(F.col("price_doc").isNull()))])
    M.regression_metrics(tested.unpivot("price_doc", ["boosted", "chained", "blend"], "model", "p"), "price_doc", "p", ["model"]).select(
        "model", "rows", "r2", "rmse", "mae").write.parquet(f"{base}/report")
    new.select(F.col("id").cast("long"), "boosted", "chained", F.col("blend").alias("price_doc")).write.parquet(f"{base}/prices")
    prices = spark.read.parquet(f"{base}/prices")
    publish_csv(spark, prices.select("id", "price_doc"), base)
    return prices
