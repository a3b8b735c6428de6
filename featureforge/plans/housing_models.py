"""Housing-price model jobs on Spark MLlib: L1 feature selection, cross-validated price model,
model-based imputation and the whole prediction job.

Boosted trees come from ``operators.boosting``, which grows the models of all folds in the same passes,
other estimators from MLlib. The driver only sees sums per bin, coefficients and one metric row per fit.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureforge.operators import boosting
from featureforge.operators import imputation as I
from featureforge.operators import learners as L
from featureforge.operators import metrics as M
from featureforge.operators import splitting as S
from featureforge.operators.ranking import row_positions
from featureforge.plans.claims import publish_csv
from featureforge.plans.housing import FEATURES, MISSINGNESS_COLS, calendar_parts, cleaned, quarterly_macro
from featureforge.session import work_path
from featureforge.sources.tables import MACRO_INDICATORS, read_table, table_path

CV_FOLDS = 5
TREE_DEPTH = 5
LEARNING_RATE = 0.1
# Columns filled by model_based_impute, in the order they are filled.
IMPUTE_ORDER = ["num_room", "build_year", "max_floor", "kitch_sq", "life_sq", "state", "material"]
WHOLE_NUMBER_COLS = {"num_room", "build_year", "max_floor", "state", "material"}
DERIVED = ["life_ratio", "kitch_ratio", "floor_ratio", "age"]


def run_lasso_feature_selection(spark: SparkSession, data_dir: str, reg: float = 0.01) -> DataFrame:
    """L1-penalised regression of ln(1 + price) on standardised, median-filled housing features."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import StandardScaler
    from pyspark.ml.regression import LinearRegression

    d = read_table(spark, data_dir, "dwellings").filter(F.col("price_doc").isNotNull())
    d = d.select(*[F.col(c).cast("double") for c in FEATURES], F.log1p("price_doc").alias("y"))
    stages = L.imputed_vector(FEATURES, "raw") + [
        StandardScaler(inputCol="raw", outputCol="x", withMean=True, withStd=True),
        LinearRegression(featuresCol="x", labelCol="y", regParam=reg, elasticNetParam=1.0, standardization=False)]
    model = Pipeline(stages=stages).fit(d)
    coefs = [float(v) for v in model.stages[-1].coefficients.toArray()]
    rows = [(f, c, c != 0.0) for f, c in zip(FEATURES, coefs)]
    return spark.createDataFrame(rows, "feature string, coefficient double, kept boolean")


def _with_derived(d: DataFrame) -> DataFrame:
    return d.withColumns({
        "life_ratio": F.when(F.col("full_sq") > 0, F.col("life_sq") / F.col("full_sq")),
        "kitch_ratio": F.when(F.col("full_sq") > 0, F.col("kitch_sq") / F.col("full_sq")),
        "floor_ratio": F.when(F.col("max_floor") > 0, F.col("floor") / F.col("max_floor")),
        "age": F.col("year") - F.col("build_year"),
    })


def house_price_frame(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Cleaned labelled sales with calendar parts, the day's macro indicators and derived sizes."""
    d = calendar_parts(cleaned(spark, data_dir).filter(F.col("price_doc").isNotNull()), "sale_date")
    macro = read_table(spark, data_dir, "macro_daily").dropDuplicates(["day"])
    # One row per calendar day: a bounded table, broadcast to the sales.
    d = _with_derived(d.join(F.broadcast(macro.withColumnRenamed("day", "sale_date")), "sale_date", "left"))
    cols = FEATURES + ["year", "month", "weekday"] + DERIVED + MACRO_INDICATORS
    d = d.select("id", *[F.col(c).cast("double").alias(c) for c in cols], F.col("price_doc").alias("y"))
    return d, cols


def _price_models(rows: DataFrame, cols: list[str], held_out: list[int], rounds: int) -> list[boosting.BoostedModel]:
    """Boosted trees for ``ly``, one model per held-out fold, all grown in the same passes over ``rows``.

    Missing features have a bin of their own.
    """
    fits = [boosting.Fit(TREE_DEPTH, LEARNING_RATE, k, squared=True) for k in held_out]
    return [model for model, _ in boosting.boosted_models(rows, cols, fits, rounds, "ly")]


def run_house_price_cv(spark: SparkSession, data_dir: str, rounds: int = 60) -> DataFrame:
    """RMSLE of a boosted-tree price model on each of five contiguous id folds, with mean and std."""
    d, cols = house_price_frame(spark, data_dir)
    folded = S.contiguous_kfold(d, ["id"], CV_FOLDS).withColumn("ly", F.log1p("y")).persist(
        StorageLevel.MEMORY_AND_DISK)
    models = _price_models(folded, cols, list(range(CV_FOLDS)), rounds)
    pred = L.union_all([model.predict(folded.filter(F.col("fold") == k), ["fold", "y"]) for k, model in enumerate(models)])
    # One metric row per fold, gathered so the folds can be released.
    per = spark.createDataFrame(M.rmsle(pred.withColumn("p", F.expm1("prediction")), "y", "p", ["fold"]).collect(),
                                "fold int, rows long, rmsle double")
    folded.unpersist()
    summary = per.agg(F.lit(-1).alias("fold"), F.sum("rows").cast("long").alias("rows"),
                      F.avg("rmsle").alias("rmsle"), F.stddev_samp("rmsle").alias("std"))
    return per.withColumn("std", F.lit(None).cast("double")).unionByName(summary)


# --- model-based imputation ---------------------------------------------------------------------

def _impute_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw dwellings with always-usable predictors: sizes as given, calendar year and product type."""
    d = read_table(spark, data_dir, "dwellings")
    return d.select("id", *[F.col(c).cast("double").alias(c) for c in IMPUTE_ORDER],
                    F.col("full_sq").cast("double").alias("full_sq"), F.col("floor").cast("double").alias("floor"),
                    F.year("sale_date").cast("double").alias("sale_year"),
                    (F.col("product_type") == "OwnerOccupier").cast("double").alias("owner_occupier"))


def run_model_based_impute(spark: SparkSession, data_dir: str, seed: int = 21) -> DataFrame:
    """Fill missing housing columns in turn by random-forest predictions from rows where they are present.

    The order is num_room, build_year, max_floor, kitch_sq, life_sq, state, material; each model
    sees full_sq, floor, sale year, product type and the columns filled before it (their NULLs
    median-filled inside the pipeline). Present values are kept; whole-number columns are
    rounded, state is kept within 1-4. After each step the table is checkpointed to the shared
    checkpoint folder, which cuts the growing lineage.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.regression import RandomForestRegressor

    d = _impute_base(spark, data_dir)
    predictors = ["full_sq", "floor", "sale_year", "owner_occupier"]
    for target in IMPUTE_ORDER:
        present = d.filter(F.col(target).isNotNull())
        if present.isEmpty():
            continue
        model = Pipeline(stages=L.imputed_vector(predictors) + [
            RandomForestRegressor(featuresCol="x", labelCol=target, numTrees=30, maxDepth=6, seed=seed)]).fit(present)
        pred = F.col("prediction")
        if target in WHOLE_NUMBER_COLS:
            pred = F.round(pred)
        if target == "state":
            pred = F.least(F.greatest(pred, F.lit(1.0)), F.lit(4.0))
        filled = model.transform(d).withColumn(target, F.coalesce(F.col(target), pred))
        d = filled.select(*d.columns).checkpoint(eager=True)
        predictors = predictors + [target]
    return d.select(F.col("id").cast("long"), *IMPUTE_ORDER)


# --- the whole prediction job -------------------------------------------------------------------

def prediction_features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """All dwellings after the cleaning rules, with imputed build years and living areas,
    calendar parts, the day's and the quarter's indicators, derived sizes and missing flags."""
    c = cleaned(spark, data_dir)
    by = I.impute_group_consensus(c.select("id", "sub_area", "max_floor", "build_year"), "build_year",
                                  ["sub_area"], "max_floor", 1500, 2020, tol=3.0)
    la = I.impute_group_ratio(c.select("id", "sub_area", "max_floor", "life_sq", "full_sq"), "life_sq", "full_sq",
                              ["sub_area"], "max_floor", 0.1)
    flags = [F.col(m).isNull().cast("double").alias(f"{m}_missing") for m in MISSINGNESS_COLS]
    base = c.select("id", "sale_date", "product_type", "full_sq", "kitch_sq", "floor", "max_floor", "material",
                    "num_room", "state", *flags)
    d = base.join(by.select("id", "build_year"), "id").join(la.select("id", "life_sq"), "id")
    d = calendar_parts(d, "sale_date")
    macro = read_table(spark, data_dir, "macro_daily").dropDuplicates(["day"]).withColumnRenamed("day", "sale_date")
    # Indicator tables have one row per day or quarter: bounded, broadcast to the sales.
    d = d.join(F.broadcast(macro), "sale_date", "left")
    d = d.join(F.broadcast(quarterly_macro(spark, data_dir)), "quarter", "left")
    d = _with_derived(d).withColumn("owner_occupier", (F.col("product_type") == "OwnerOccupier").cast("double"))
    cols = (FEATURES + ["year", "month", "weekday", "owner_occupier"] + DERIVED + MACRO_INDICATORS
            + [f"{c}_q" for c in MACRO_INDICATORS] + [f"{m}_missing" for m in MISSINGNESS_COLS])
    out = d.select("id", "sale_date", *[F.col(x).cast("double").alias(x) for x in cols])
    return out, cols


def run_house_price_prediction(spark: SparkSession, data_dir: str, rounds: int = 80) -> DataFrame:
    """Predicted price of every unsold dwelling, published as a headed CSV (id,price_doc).

    The model is a boosted-tree regression of ln(1 + price) fitted on all labelled sales. Its
    validation RMSLE comes from a second fit on the first 80% of labelled sales in (sale_date,
    id) order, scored on the rest, and is written to ``<work>/house_price_prediction/<run>/validation``.
    """
    feats, cols = prediction_features(spark, data_dir)
    raw = read_table(spark, data_dir, "dwellings", ["id", "price_doc"])
    d = feats.join(raw, "id").withColumn("ly", F.log1p("price_doc")).persist(StorageLevel.MEMORY_AND_DISK)
    placed, n = row_positions(d.filter(F.col("price_doc").isNotNull()), ["sale_date", "id"])
    labelled = placed.withColumn("fold", (F.col("position") > int(0.8 * n)).cast("int"))
    run = uuid.uuid4().hex[:12]
    out_dir = work_path(spark, "house_price_prediction", L.input_fingerprint(
        spark, [table_path(data_dir, "dwellings"), table_path(data_dir, "macro_daily")], f"hpp-trees:{rounds}"))

    # The later sales are fold 1; no sale is in fold -1, so the second model learns from all.
    early, model = _price_models(labelled, cols, [1, -1], rounds)
    pred = early.predict(labelled.filter("fold = 1"), ["price_doc"]).withColumn("p", F.expm1("prediction"))
    M.rmsle(pred, "price_doc", "p").write.mode("overwrite").parquet(f"{out_dir}/validation-{run}")

    price = F.expm1("prediction")
    ok = F.when(~F.isnan(price) & (price > 1.0) & (price < F.lit(float("inf"))), price).otherwise(F.lit(1.0))
    sub = model.predict(d.filter(F.col("price_doc").isNull()), ["id"]).select(F.col("id").cast("long"), ok.alias("price_doc"))
    path = publish_csv(spark, sub, out_dir)
    d.unpersist()
    return spark.read.schema("id bigint, price_doc double").option("header", "true").csv(path)
