"""Evaluation operators: AUC / normalised Gini, ROC curve, log loss, confusion, regression errors.

AUC and ROC need the score axis in order. Rows are first counted per (group, distinct score);
the running counts come from :func:`featureforge.operators.ranking.prefix_sums`, which never puts
a whole group into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureforge.functions.columns import join_null_safe, safe_div
from featureforge.operators.ranking import prefix_sums


def score_counts(df: DataFrame, group_cols: Sequence[str], y: str, p: str) -> DataFrame:
    """Positives and negatives per (group, distinct score)."""
    return df.groupBy(*group_cols, F.col(p).alias("_s")).agg(
        F.count_if(F.col(y) == 1).alias("pos"), F.count_if(F.col(y) == 0).alias("neg"))


def auc_table(df: DataFrame, group_cols: Sequence[str], y: str, p: str) -> DataFrame:
    """Per group: rows, positives, AUC (ties count one half) and Gini = 2 AUC - 1.

    AUC = sum over distinct scores of pos(s) * (neg below s + neg(s) / 2) / (P * N); NULL when a
    class is absent.
    """
    g = list(group_cols)
    c = score_counts(df, g, y, p)
    c = prefix_sums(c, g, "_s", ["neg"])
    agg = c.groupBy(*g).agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"),
        F.sum(F.col("pos").cast("double") * (F.col("neg_before") + F.col("neg") * 0.5)).alias("_area"))
    auc = F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_area") / (F.col("P").cast("double") * F.col("N")))
    return agg.select(*g, (F.col("P") + F.col("N")).cast("long").alias("rows"), F.col("P").cast("long").alias("positives"),
                      auc.alias("auc"), (2 * auc - 1).alias("gini"))


def roc_points(df: DataFrame, group_cols: Sequence[str], y: str, p: str) -> DataFrame:
    """Per group and distinct score s: fpr and tpr of the rule score >= s."""
    g = list(group_cols)
    c = score_counts(df, g, y, p)
    c = prefix_sums(c, g, "_s", ["pos", "neg"], descending=True, inclusive=True)
    tot = c.groupBy(*g).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    c = join_null_safe(c, F.broadcast(tot), g) if g else c
    return c.select(*g, F.col("_s").alias("threshold"), safe_div("neg_upto", "N").alias("fpr"),
                    safe_div("pos_upto", "P").alias("tpr"))


def log_loss(df: DataFrame, group_cols: Sequence[str], y: str, p: str, eps: float = 1e-15) -> DataFrame:
    q = F.least(F.greatest(F.col(p), F.lit(eps)), F.lit(1 - eps))
    ll = F.col(y) * F.log(q) + (1 - F.col(y)) * F.log(1 - q)
    return df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("rows"), (-F.avg(ll)).alias("log_loss"))


def confusion(df: DataFrame, group_cols: Sequence[str], y: str, p: str, threshold: float = 0.5) -> DataFrame:
    pred = F.col(p) > threshold
    pos = F.col(y) == 1
    agg = df.groupBy(*group_cols).agg(
        F.count_if(pred & pos).alias("tp"), F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & ~pos).alias("tn"), F.count_if(~pred & pos).alias("fn"))
    rows = F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")
    return agg.select(*group_cols, *[F.col(c).cast("long") for c in ["tp", "fp", "tn", "fn"]],
                      ((F.col("tp") + F.col("tn")) / rows).alias("accuracy"),
                      (F.greatest(F.col("tp") + F.col("fn"), F.col("tn") + F.col("fp")) / rows).alias("baseline"))


def regression_metrics(df: DataFrame, y: str, p: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """MSE, RMSE, MAE, R² and mean error per group."""
    e = F.col(p) - F.col(y)
    agg = df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae"),
        F.avg(e).alias("mean_error"), F.var_pop(y).alias("_vy"))
    return agg.select(*group_cols, "rows", "mse", F.sqrt("mse").alias("rmse"), "mae",
                      (1 - safe_div("mse", "_vy")).alias("r2"), "mean_error")


def rmsle(df: DataFrame, y: str, p: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """sqrt(mean((ln(1 + max(p, 0)) - ln(1 + y))^2)) over non-NULL rows."""
    d = F.log1p(F.greatest(F.col(p), F.lit(0.0))) - F.log1p(F.col(y))
    ok = df.filter(F.col(p).isNotNull() & F.col(y).isNotNull())
    return ok.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(d * d)).alias("rmsle"))
