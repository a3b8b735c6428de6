"""Market moves told from what was posted that day."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, Normalizer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureforge.functions.columns import hash_unit
from featureforge.operators import metrics as M
from featureforge.plans.posts import distinct_posts
from featureforge.session import run_path
from featureforge.sources.tables import read_table

#: Words are counted by hash, so a day's text takes a fixed width however long it is.
WORD_BUCKETS = 1 << 12
SPLIT_SEED = 23
TRAIN_SHARE = 0.8


def daily_directions(macro: DataFrame, indicator: str) -> DataFrame:
    """``(day, label)``: 1 if the indicator is at least its latest earlier value, for days that have both."""
    # The calendar has one row per day, which is small; days without a value are skipped when looking back.
    value = F.col(indicator)
    before = F.last(value, ignorenulls=True).over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    return macro.dropDuplicates(["day"]).select("day", value.alias("value"), before.alias("before")).dropna().select(
        "day", (F.col("value") >= F.col("before")).cast("int").alias("label"))


def daily_words(posts: DataFrame) -> DataFrame:
    """``(day, posts, counts)``: word counts of all posts of a day, added up from the counts of single posts."""
    words = F.transform(F.regexp_extract_all(F.coalesce("tweets", F.lit("")), F.lit("[A-Za-z]+"), F.lit(0)), F.lower)
    counted = Pipeline(stages=[
        StopWordsRemover(inputCol="all_words", outputCol="words", stopWords=StopWordsRemover.loadDefaultStopWords("english"), locale="en_US"),
        HashingTF(inputCol="words", outputCol="counts", numFeatures=WORD_BUCKETS)])
    rows = posts.select(F.to_date("time").alias("day"), words.alias("all_words"))
    return counted.fit(rows).transform(rows).groupBy("day").agg(F.count(F.lit(1)).alias("posts"), Summarizer.sum(F.col("counts")).alias("counts"))


def run_market_direction_from_posts(spark: SparkSession, data_dir: str, indicator: str = "oil_urals") -> DataFrame:
    """Probability, for each day with posts, that the oil price holds or rises that day.

    A logistic regression on weighted word counts learns from four fifths of the days, word weights
    included. Accuracy and AUC on the other days, beside the share of their commoner label, go to
    ``<work>/market_direction_from_posts/<run>/report``.
    """
    base = run_path(spark, "market_direction_from_posts")
    days = daily_words(distinct_posts(spark, data_dir)).join(daily_directions(read_table(spark, data_dir, "macro_daily"), indicator), "day")
    days.withColumn("split", F.when(hash_unit(SPLIT_SEED, "day") < TRAIN_SHARE, "train").otherwise("valid")).write.parquet(f"{base}/days")
    days = spark.read.parquet(f"{base}/days")
    train = days.filter(F.col("split") == "train")
    columns = ["day", "posts", "label", "split"]
    if train.isEmpty():
        return days.select(*columns, F.lit(0.5).alias("probability"))
    model = Pipeline(stages=[IDF(inputCol="counts", outputCol="weighted"), Normalizer(inputCol="weighted", outputCol="x"),
                             LogisticRegression(featuresCol="x", labelCol="label", regParam=0.01)]).fit(train)
    model.transform(days).select(*columns, vector_to_array("probability")[1].alias("probability")).write.parquet(f"{base}/scores")
    scores = spark.read.parquet(f"{base}/scores")
    valid = scores.filter(F.col("split") == "valid")
    M.auc_table(valid, ["split"], "label", "probability").select("split", "rows", "auc").join(
        M.confusion(valid, ["split"], "label", "probability", 0.5).select("split", "accuracy", F.col("baseline").alias("commoner_label")),
        "split").write.parquet(f"{base}/report")
    return scores
