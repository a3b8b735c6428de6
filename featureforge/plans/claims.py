"""Claim-risk jobs over ``policies`` (labelled and unlabelled) and level-one ``model_scores``.

``run_*`` functions take a session and the table folder; ``*_SQL`` constants state the same
results in DuckDB SQL for the test suite.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureforge.functions.columns import attach_one_row
from featureforge.operators import encoding as E
from featureforge.operators import metrics as M
from featureforge.operators import splitting as S
from featureforge.session import replace_text_file, run_path, work_path
from featureforge.sources.tables import CLAIM_FEATURE_NAMES, read_table

MODELS = ["gbm_a", "gbm_b", "logit_l2", "forest", "net_1"]
# Blend weights per level-one model.
BLEND_WEIGHTS = {"gbm_a": 0.3, "gbm_b": 0.3, "logit_l2": 0.1, "forest": 0.2, "net_1": 0.1}
CAT_FEATURES = [c for c in CLAIM_FEATURE_NAMES if c.endswith("_cat")]
CROSS_PAIRS = [("ps_car_11_cat", "ps_ind_05_cat"), ("ps_car_01_cat", "ps_ind_02_cat")]
SPLIT_SEED = 42
UNDERSAMPLE_SEED = 7
FOLDS = 5

_HASH_SQL = "(('0x' || substr(md5('{seed}:' || {col}::VARCHAR), 1, 8))::UBIGINT::DOUBLE / 4294967296.0)"


def _policies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "policies")


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores").distinct()


def with_missing_codes(df: DataFrame) -> DataFrame:
    """Feature value -1 means missing: it becomes NULL, types unchanged."""
    types = dict(df.dtypes)
    return df.withColumns({c: F.when(F.col(c) != -1, F.col(c)).cast(types[c]) for c in CLAIM_FEATURE_NAMES
                           if c in types})


def write_claims_prepare(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Declared-schema read, duplicate ids rejected, -1 to NULL, train and test tables written."""
    raw = _policies(spark, data_dir)
    counts = raw.groupBy("id").agg(F.count(F.lit(1)).alias("_n"))
    dup = counts.filter(F.col("_n") > 1).select("id")
    raw.join(dup, "id", "left_semi").write.mode("overwrite").parquet(f"{out_dir}/rejected_duplicate_ids")
    clean = with_missing_codes(raw.join(dup, "id", "left_anti"))
    clean = clean.select("id", F.when(F.col("target").isNotNull(), "train").otherwise("test").alias("set"),
                         "target", *CLAIM_FEATURE_NAMES)
    clean.write.mode("overwrite").partitionBy("set").parquet(f"{out_dir}/policies")
    back = spark.read.parquet(f"{out_dir}/policies")
    return back.select("id", "set", "target", *CLAIM_FEATURE_NAMES)


def run_claims_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared claims: -1 codes as NULL, a train/test marker, written as two partitions."""
    return write_claims_prepare(spark, data_dir, run_path(spark, "claims_prepare"))


CLAIMS_PREPARE_SQL = ("SELECT id, CASE WHEN target IS NOT NULL THEN 'train' ELSE 'test' END AS set, target, "
                      + ", ".join(f"CASE WHEN {c} <> -1 THEN {c} END AS {c}" for c in CLAIM_FEATURE_NAMES)
                      + " FROM policies WHERE id IN (SELECT id FROM policies GROUP BY id HAVING count(*) = 1)")


def run_claim_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, claims and claim rate for every level of every categorical feature (labelled rows)."""
    lab = _policies(spark, data_dir).filter(F.col("target").isNotNull())
    levels = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("level")) for c in CAT_FEATURES])
    long = lab.select("target", F.explode(levels).alias("l")).select("l.feature", "l.level", "target")
    agg = long.groupBy("feature", "level").agg(F.count(F.lit(1)).alias("rows"),
                                                F.sum("target").cast("long").alias("positives"))
    return agg.select("feature", F.col("level").cast("int"), "rows", "positives",
                      (F.col("positives") / F.col("rows")).alias("rate"))


CLAIM_RATE_BY_CATEGORY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, {c}::INTEGER AS level, count(*) AS rows, sum(target)::BIGINT AS positives, "
    f"sum(target) / count(*)::DOUBLE AS rate FROM policies WHERE target IS NOT NULL GROUP BY {c}" for c in CAT_FEATURES)


def run_smoothed_target_encoding(spark: SparkSession, data_dir: str, key: str = "ps_car_11_cat") -> DataFrame:
    """Claim rate per level shrunk to the prior by a logistic weight of level size."""
    p = _policies(spark, data_dir)
    table, prior = E.smoothed_target_table(p.filter(F.col("target").isNotNull()), key, "target", 200.0, 10.0)
    out = attach_one_row(p.select("id", key).join(F.broadcast(table), key, "left"), prior)
    return out.select("id", F.col(key).alias("level"), F.coalesce("_enc", "_prior").alias("encoded"))


SMOOTHED_TARGET_ENCODING_SQL = """
WITH lab AS (SELECT * FROM policies WHERE target IS NOT NULL),
pr AS (SELECT avg(target) AS prior FROM lab),
lv AS (SELECT ps_car_11_cat, count(*) AS n, avg(target) AS m FROM lab GROUP BY 1),
enc AS (SELECT ps_car_11_cat, (1 / (1 + exp(-(n - 200) / 10.0))) * m + (1 - 1 / (1 + exp(-(n - 200) / 10.0))) * prior
               AS v FROM lv, pr)
SELECT p.id, p.ps_car_11_cat AS level, coalesce(enc.v, pr.prior) AS encoded
FROM policies p LEFT JOIN enc USING (ps_car_11_cat), pr
"""


def claim_folds(spark: SparkSession, data_dir: str, k: int = FOLDS) -> DataFrame:
    p = _policies(spark, data_dir).select("id", "target")
    lab = S.contiguous_kfold(p.filter(F.col("target").isNotNull()).select("id"), ["id"], k)
    return p.join(lab, "id", "left").select("id", F.col("fold").cast("int"))


def run_claim_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five contiguous folds of labelled policies in id order; unlabelled rows get NULL."""
    return claim_folds(spark, data_dir)


CLAIM_FOLDS_CTE = """
WITH lab AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS p, count(*) OVER () AS n FROM policies
             WHERE target IS NOT NULL),
f AS (SELECT id, CASE WHEN p < (n % 5) * (n // 5 + 1) THEN p // (n // 5 + 1)
                      ELSE (n % 5) + (p - (n % 5) * (n // 5 + 1)) // (n // 5) END AS fold FROM lab),
folds AS (SELECT p.id, f.fold::INTEGER AS fold FROM policies p LEFT JOIN f USING (id))
"""

CLAIM_KFOLD_SQL = CLAIM_FOLDS_CTE + "SELECT id, fold FROM folds"


def run_claim_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 split of labelled policies with exactly round-half-up(0.8 c) train rows per class."""
    lab = _policies(spark, data_dir).filter(F.col("target").isNotNull()).select("id", "target")
    return S.stratified_split(lab, "id", "target", 8, SPLIT_SEED).select("id", "target", "split")


CLAIM_STRATIFIED_SPLIT_SQL = f"""
WITH r AS (SELECT id, target, row_number() OVER (PARTITION BY target ORDER BY {_HASH_SQL.format(seed=SPLIT_SEED, col='id')}, id)
                  AS rn, count(*) OVER (PARTITION BY target) AS c FROM policies WHERE target IS NOT NULL)
SELECT id, target, CASE WHEN rn <= (8 * c * 10 + 50) // 100 THEN 'train' ELSE 'valid' END AS split FROM r
"""


def run_claim_undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    """All claims and about a tenth of non-claims, chosen by a hash of id and seed."""
    lab = _policies(spark, data_dir).filter(F.col("target").isNotNull()).select("id", "target")
    return S.undersample(lab, "id", "target", 0.1, UNDERSAMPLE_SEED)


CLAIM_UNDERSAMPLE_SQL = f"""
SELECT id, target FROM policies
WHERE target = 1 OR (target = 0 AND {_HASH_SQL.format(seed=UNDERSAMPLE_SEED, col='id')} < 0.1)
"""


def run_claim_zero_rate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of zeros per feature in labelled versus unlabelled policies, and all-zero flags."""
    p = _policies(spark, data_dir)
    lab = F.col("target").isNotNull()
    aggs = [F.count_if(lab).alias("_nl"), F.count_if(~lab).alias("_nu")]
    for i, c in enumerate(CLAIM_FEATURE_NAMES):
        aggs += [F.count_if(lab & (F.col(c) == 0)).alias(f"l{i}"), F.count_if(~lab & (F.col(c) == 0)).alias(f"u{i}")]
    one = p.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("feature"),
                              F.when(F.col("_nl") > 0, F.col(f"l{i}") / F.col("_nl")).alias("train_zero"),
                              F.when(F.col("_nu") > 0, F.col(f"u{i}") / F.col("_nu")).alias("test_zero"))
                     for i, c in enumerate(CLAIM_FEATURE_NAMES)])
    out = one.select(F.explode(rows).alias("r")).select("r.*")
    return out.select("feature", "train_zero", "test_zero", (F.col("train_zero") - F.col("test_zero")).alias("diff"),
                      ((F.col("train_zero") == 1) & (F.col("test_zero") == 1)).alias("all_zero"))


CLAIM_ZERO_RATE_DRIFT_SQL = "WITH z AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, (count(*) FILTER (WHERE target IS NOT NULL AND {c} = 0)) / "
    f"NULLIF(count(*) FILTER (WHERE target IS NOT NULL), 0)::DOUBLE AS train_zero, "
    f"(count(*) FILTER (WHERE target IS NULL AND {c} = 0)) / NULLIF(count(*) FILTER (WHERE target IS NULL), 0)::DOUBLE"
    f" AS test_zero FROM policies" for c in CLAIM_FEATURE_NAMES
) + ") SELECT feature, train_zero, test_zero, train_zero - test_zero AS diff, " \
    "(train_zero = 1 AND test_zero = 1) AS all_zero FROM z"


def run_claim_category_crosses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crossed categories of two feature pairs, label-encoded by sorted text (code table per pair)."""
    p = _policies(spark, data_dir)
    crosses = F.array(*[F.struct(F.lit(f"{a}_{b}").alias("pair"),
                                 F.concat_ws("_", F.col(a).cast("string"), F.col(b).cast("string")).alias("cross"))
                        for a, b in CROSS_PAIRS])
    long = p.select("id", F.explode(crosses).alias("x")).select("id", "x.pair", "x.cross")
    codes = long.select("pair", "cross").distinct()
    # The code table has one row per distinct cross, so numbering it is cheap.
    codes = codes.withColumn("code", (F.row_number().over(Window.partitionBy("pair").orderBy("cross")) - 1).cast("int"))
    return long.join(F.broadcast(codes), ["pair", "cross"]).select("id", "pair", "cross", "code")


CLAIM_CATEGORY_CROSSES_SQL = "WITH x AS (" + " UNION ALL ".join(
    f"SELECT id, '{a}_{b}' AS pair, {a}::VARCHAR || '_' || {b}::VARCHAR AS \"cross\" FROM policies" for a, b in CROSS_PAIRS
) + """), c AS (SELECT pair, "cross", (row_number() OVER (PARTITION BY pair ORDER BY "cross") - 1)::INTEGER AS code
             FROM (SELECT DISTINCT pair, "cross" FROM x))
SELECT id, pair, "cross", code FROM x JOIN c USING (pair, "cross")
"""


def run_claim_low_variance_features(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k features of lowest population std (-1 ignored), name ascending on ties."""
    p = with_missing_codes(_policies(spark, data_dir))
    one = p.agg(*[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(CLAIM_FEATURE_NAMES)])
    rows = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"s{i}").alias("std"))
                     for i, c in enumerate(CLAIM_FEATURE_NAMES)])
    long = one.select(F.explode(rows).alias("r")).select("r.*")
    w = Window.orderBy(F.col("std").asc_nulls_last(), "feature")
    return long.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


CLAIM_LOW_VARIANCE_FEATURES_SQL = "WITH s AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, stddev_pop(CASE WHEN {c} <> -1 THEN {c} END) AS std FROM policies"
    for c in CLAIM_FEATURE_NAMES
) + """), r AS (SELECT feature, std, row_number() OVER (ORDER BY std ASC NULLS LAST, feature)::INTEGER AS rank FROM s)
SELECT * FROM r WHERE rank <= 10"""


def align_scores(spark: SparkSession, data_dir: str, reject_dir: str | None = None) -> DataFrame:
    """One row per policy id in both tables: label, fold and one score column per model.

    Ids absent from policies, and ids whose rows disagree on the fold, are written to
    ``reject_dir`` (when given) and left out.
    """
    s = _scores(spark, data_dir)
    per = s.groupBy("id").agg(
        F.count_distinct(F.coalesce(F.col("fold").cast("int"), F.lit(-1))).alias("_folds"),
        F.max("fold").alias("fold"),
        *[F.max(F.when(F.col("model") == m, F.col("score"))).alias(m) for m in MODELS])
    pol = _policies(spark, data_dir).select("id", "target")
    known = per.join(pol, "id", "inner")
    if reject_dir is not None:
        missing = per.join(pol, "id", "left_anti").select("id", F.lit("missing_policy").alias("reason"))
        split = known.filter(F.col("_folds") > 1).select("id", F.lit("fold_disagreement").alias("reason"))
        missing.unionByName(split).write.mode("overwrite").parquet(f"{reject_dir}/rejected")
    good = known.filter(F.col("_folds") == 1)
    return good.select("id", F.col("target").cast("tinyint"), F.col("fold").cast("tinyint"), *MODELS)


def run_align_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model scores side by side per policy, joined to the label; rejects written aside."""
    out_dir = run_path(spark, "align_model_scores")
    aligned = align_scores(spark, data_dir, out_dir)
    aligned.write.mode("overwrite").parquet(f"{out_dir}/aligned")
    return spark.read.parquet(f"{out_dir}/aligned")


ALIGN_CTE = """
WITH s AS (SELECT DISTINCT * FROM model_scores),
per AS (SELECT id, count(DISTINCT coalesce(fold::INTEGER, -1)) AS nf, max(fold) AS fold,
               max(score) FILTER (WHERE model = 'gbm_a') AS gbm_a, max(score) FILTER (WHERE model = 'gbm_b') AS gbm_b,
               max(score) FILTER (WHERE model = 'logit_l2') AS logit_l2,
               max(score) FILTER (WHERE model = 'forest') AS forest, max(score) FILTER (WHERE model = 'net_1') AS net_1
        FROM s GROUP BY id),
al AS (SELECT per.id, p.target::TINYINT AS target, per.fold::TINYINT AS fold, gbm_a, gbm_b, logit_l2, forest, net_1
       FROM per JOIN policies p USING (id) WHERE nf = 1)
"""

ALIGN_MODEL_SCORES_SQL = ALIGN_CTE + "SELECT * FROM al"


def _labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    pol = _policies(spark, data_dir).filter(F.col("target").isNotNull()).select("id", "target")
    return _scores(spark, data_dir).join(pol, "id")


def run_model_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC (ties half) and normalised Gini per model and fold, plus fold -1 for all folds."""
    ls = _labelled_scores(spark, data_dir)
    both = ls.select("model", F.col("fold").cast("int").alias("fold"), "target", "score").unionByName(
        ls.select("model", F.lit(-1).alias("fold"), "target", "score"))
    return M.auc_table(both, ["model", "fold"], "target", "score")


LABELLED_SCORES_CTE = """
WITH ls AS (SELECT s.model, s.id, s.fold::INTEGER AS fold, s.score, p.target
            FROM (SELECT DISTINCT * FROM model_scores) s JOIN policies p USING (id) WHERE p.target IS NOT NULL)
"""


def _auc_sql(source: str, group: str) -> str:
    return f"""
c AS (SELECT {group}, score, count(*) FILTER (WHERE target = 1) AS pos, count(*) FILTER (WHERE target = 0) AS neg
      FROM {source} GROUP BY {group}, score),
b AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY {group} ORDER BY score
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb FROM c),
a AS (SELECT {group}, sum(pos) AS P, sum(neg) AS N, sum(pos * (nb + 0.5 * neg)) AS area FROM b GROUP BY {group})
"""


MODEL_GINI_SQL = LABELLED_SCORES_CTE + """,
u AS (SELECT model, fold, target, score FROM ls UNION ALL SELECT model, -1, target, score FROM ls),""" + _auc_sql(
    "u", "model, fold") + """
SELECT model, fold, (P + N)::BIGINT AS rows, P::BIGINT AS positives,
       CASE WHEN P > 0 AND N > 0 THEN area / (P * N) END AS auc,
       2 * CASE WHEN P > 0 AND N > 0 THEN area / (P * N) END - 1 AS gini FROM a
"""


def run_model_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean binary cross-entropy of each model's clipped out-of-fold probabilities."""
    return M.log_loss(_labelled_scores(spark, data_dir), ["model"], "target", "score")


MODEL_LOG_LOSS_SQL = LABELLED_SCORES_CTE + """
SELECT model, count(*) AS rows,
       -avg(target * ln(least(greatest(score, 1e-15), 1 - 1e-15))
            + (1 - target) * ln(1 - least(greatest(score, 1e-15), 1 - 1e-15))) AS log_loss
FROM ls GROUP BY model
"""


def run_model_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """False and true positive rates at every distinct score of each model, plus the (0, 0) end."""
    roc = M.roc_points(_labelled_scores(spark, data_dir), ["model"], "target", "score")
    ends = spark.createDataFrame([(m, 2.0, 0.0, 0.0) for m in MODELS], "model string, threshold double, fpr double, tpr double")
    present = roc.select("model").distinct()
    return roc.unionByName(ends.join(present, "model", "left_semi"))


MODEL_ROC_CURVE_SQL = LABELLED_SCORES_CTE + """,
c AS (SELECT model, score, count(*) FILTER (WHERE target = 1) AS pos, count(*) FILTER (WHERE target = 0) AS neg
      FROM ls GROUP BY 1, 2),
r AS (SELECT model, score, sum(pos) OVER w AS cp, sum(neg) OVER w AS cn,
             sum(pos) OVER (PARTITION BY model) AS P, sum(neg) OVER (PARTITION BY model) AS N
      FROM c WINDOW w AS (PARTITION BY model ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT model, score AS threshold, cn / NULLIF(N, 0)::DOUBLE AS fpr, cp / NULLIF(P, 0)::DOUBLE AS tpr FROM r
UNION ALL SELECT DISTINCT model, 2.0, 0.0, 0.0 FROM ls
"""


def _weight(c: F.Column) -> F.Column:
    expr = None
    for m, w in BLEND_WEIGHTS.items():
        expr = F.when(c == m, F.lit(w)) if expr is None else expr.when(c == m, F.lit(w))
    return expr


def blend_scores(scores: DataFrame) -> DataFrame:
    """Per id, over the models present (weights renormalised): arithmetic, geometric, harmonic means.

    A score of exactly 0 (possible for rounded scores) makes the geometric and harmonic means 0,
    their limits, instead of a logarithm or division error.
    """
    s = scores.filter(F.col("model").isin(*MODELS)).withColumn("w", _weight(F.col("model")))
    pos = F.col("score") > 0
    agg = s.groupBy("id").agg(
        F.count(F.lit(1)).alias("models"), F.sum("w").alias("_w"), F.sum(F.col("w") * F.col("score")).alias("_a"),
        F.count_if(~pos).alias("_zeros"),
        F.sum(F.when(pos, F.col("w") * F.log("score"))).alias("_g"),
        F.sum(F.when(pos, F.col("w") / F.col("score"))).alias("_h"))
    zero = F.col("_zeros") > 0
    return agg.select("id", F.col("models").cast("int"), (F.col("_a") / F.col("_w")).alias("arithmetic"),
                      F.when(zero, 0.0).otherwise(F.exp(F.col("_g") / F.col("_w"))).alias("geometric"),
                      F.when(zero, 0.0).otherwise(F.col("_w") / F.col("_h")).alias("harmonic"))


def run_blend_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted arithmetic, geometric and harmonic means of the model scores per policy."""
    return blend_scores(_scores(spark, data_dir))


BLEND_CTE = """
WITH s AS (SELECT *, CASE model WHEN 'gbm_a' THEN 0.3 WHEN 'gbm_b' THEN 0.3 WHEN 'logit_l2' THEN 0.1
                               WHEN 'forest' THEN 0.2 WHEN 'net_1' THEN 0.1 END::DOUBLE AS w
           FROM (SELECT DISTINCT * FROM model_scores) WHERE model IN ('gbm_a', 'gbm_b', 'logit_l2', 'forest', 'net_1')),
bl AS (SELECT id, count(*)::INTEGER AS models, sum(w * score) / sum(w) AS arithmetic,
              CASE WHEN min(score) <= 0 THEN 0.0
                   ELSE exp(sum(w * ln(greatest(score, 1e-300))) / sum(w)) END AS geometric,
              CASE WHEN min(score) <= 0 THEN 0.0 ELSE sum(w) / sum(w / greatest(score, 1e-300)) END AS harmonic
       FROM s GROUP BY id)
"""

BLEND_MODEL_SCORES_SQL = BLEND_CTE + "SELECT * FROM bl"

WEIGHT_GRID = [round(i / 10, 1) for i in range(11)]


def run_blend_weight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini of w * gbm_a + (1 - w) * net_1 over a weight grid; best = highest Gini, smallest w."""
    ls = _labelled_scores(spark, data_dir)
    a = ls.filter(F.col("model") == "gbm_a").select("id", "target", F.col("score").alias("a"))
    b = ls.filter(F.col("model") == "net_1").select("id", F.col("score").alias("b"))
    j = a.join(b, "id").select("target", "a", "b", F.explode(F.array(*[F.lit(w) for w in WEIGHT_GRID])).alias("weight"))
    j = j.withColumn("blend", F.col("weight") * F.col("a") + (F.lit(1.0) - F.col("weight")) * F.col("b"))
    g = M.auc_table(j, ["weight"], "target", "blend").select("weight", "gini")
    w = Window.orderBy(F.desc_nulls_last("gini"), "weight")
    return g.withColumn("best", F.row_number().over(w) == 1)


BLEND_WEIGHT_SEARCH_SQL = LABELLED_SCORES_CTE + """,
ab AS (SELECT a.target, a.score AS a, b.score AS b FROM ls a JOIN ls b ON a.id = b.id AND a.model = 'gbm_a'
       AND b.model = 'net_1'),
g AS (SELECT unnest([""" + ", ".join(f"{w}" for w in WEIGHT_GRID) + """]::DOUBLE[]) AS weight),
x AS (SELECT weight, target, weight * a + (1.0 - weight) * b AS score FROM ab, g),""" + _auc_sql("x", "weight") + """,
r AS (SELECT weight, 2 * CASE WHEN P > 0 AND N > 0 THEN area / (P * N) END - 1 AS gini FROM a)
SELECT weight, gini, row_number() OVER (ORDER BY gini DESC NULLS LAST, weight) = 1 AS best FROM r
"""


def run_model_confusion(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Confusion counts, accuracy and majority baseline per model at score > threshold."""
    return M.confusion(_labelled_scores(spark, data_dir), ["model"], "target", "score", threshold)


MODEL_CONFUSION_SQL = LABELLED_SCORES_CTE + """
SELECT model, count(*) FILTER (WHERE score > 0.5 AND target = 1) AS tp,
       count(*) FILTER (WHERE score > 0.5 AND target = 0) AS fp,
       count(*) FILTER (WHERE NOT score > 0.5 AND target = 0) AS tn,
       count(*) FILTER (WHERE NOT score > 0.5 AND target = 1) AS fn,
       (count(*) FILTER (WHERE (score > 0.5) = (target = 1))) / count(*)::DOUBLE AS accuracy,
       greatest(count(*) FILTER (WHERE target = 1), count(*) FILTER (WHERE target = 0)) / count(*)::DOUBLE AS baseline
FROM ls GROUP BY model
"""


def run_best_model_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each model has the smallest absolute error (earliest model wins ties)."""
    al = _labelled_scores(spark, data_dir).groupBy("id").agg(
        F.max("target").alias("target"), *[F.max(F.when(F.col("model") == m, F.col("score"))).alias(m) for m in MODELS]).dropna()
    errs = F.array(*[F.abs(F.col("target") - F.col(m)) for m in MODELS])
    names = F.array(*[F.lit(m) for m in MODELS])
    win = al.select(F.element_at(names, F.array_position(errs, F.array_min(errs)).cast("int")).alias("model"))
    counts = win.groupBy("model").agg(F.count(F.lit(1)).alias("wins"))
    total = al.agg(F.count(F.lit(1)).alias("_n"))
    models = spark.createDataFrame([(m,) for m in MODELS], "model string")
    out = attach_one_row(models.join(counts, "model", "left"), total)
    return out.select("model", F.coalesce("wins", F.lit(0)).cast("long").alias("wins"),
                      F.when(F.col("_n") > 0, F.coalesce("wins", F.lit(0)) / F.col("_n")).alias("share"))


BEST_MODEL_COUNTS_SQL = LABELLED_SCORES_CTE + """,
f AS (SELECT id, max(target) AS target, max(score) FILTER (WHERE model = 'gbm_a') AS gbm_a,
             max(score) FILTER (WHERE model = 'gbm_b') AS gbm_b, max(score) FILTER (WHERE model = 'logit_l2') AS logit_l2,
             max(score) FILTER (WHERE model = 'forest') AS forest, max(score) FILTER (WHERE model = 'net_1') AS net_1
      FROM ls GROUP BY id HAVING count(DISTINCT model) = 5),
e AS (SELECT [abs(target - gbm_a), abs(target - gbm_b), abs(target - logit_l2), abs(target - forest),
              abs(target - net_1)] AS errs FROM f),
w AS (SELECT ['gbm_a', 'gbm_b', 'logit_l2', 'forest', 'net_1'][list_position(errs, list_min(errs))] AS model FROM e),
m AS (SELECT unnest(['gbm_a', 'gbm_b', 'logit_l2', 'forest', 'net_1']) AS model)
SELECT m.model, count(w.model) AS wins, count(w.model) / NULLIF((SELECT count(*) FROM f), 0)::DOUBLE AS share
FROM m LEFT JOIN w USING (model) GROUP BY m.model
"""


def run_compare_two_models(spark: SparkSession, data_dir: str, first: str = "gbm_a", second: str = "gbm_b") -> DataFrame:
    """Gaps between two models' scores on shared ids: mean gap, RMSE, share lower, max |gap|."""
    s = _scores(spark, data_dir)
    a = s.filter(F.col("model") == first).select("id", F.col("score").alias("a"))
    b = s.filter(F.col("model") == second).select("id", F.col("score").alias("b"))
    g = a.join(b, "id").select((F.col("a") - F.col("b")).alias("g"))
    return g.agg(F.count(F.lit(1)).alias("rows"), F.avg("g").alias("mean_gap"), F.sqrt(F.avg(F.col("g") * F.col("g")))
                 .alias("rmse"), F.avg((F.col("g") < 0).cast("double")).alias("share_lower"),
                 F.max(F.abs("g")).alias("max_abs_gap"))


COMPARE_TWO_MODELS_SQL = """
WITH s AS (SELECT DISTINCT * FROM model_scores),
g AS (SELECT a.score - b.score AS g FROM s a JOIN s b ON a.id = b.id AND a.model = 'gbm_a' AND b.model = 'gbm_b')
SELECT count(*) AS rows, avg(g) AS mean_gap, sqrt(avg(g * g)) AS rmse, avg(CASE WHEN g < 0 THEN 1.0 ELSE 0.0 END)
       AS share_lower, max(abs(g)) AS max_abs_gap FROM g
"""


def run_model_majority_vote(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Hard majority vote of thresholded model predictions per id; a tie gives 0."""
    s = _scores(spark, data_dir)
    agg = s.groupBy("id").agg(F.count(F.lit(1)).alias("voters"), F.count_if(F.col("score") > threshold).alias("ones"))
    return agg.select("id", F.col("voters").cast("int"), F.col("ones").cast("int"),
                      F.when(F.col("ones") * 2 > F.col("voters"), 1).otherwise(0).alias("vote"))


MODEL_MAJORITY_VOTE_SQL = """
SELECT id, count(*)::INTEGER AS voters, (count(*) FILTER (WHERE score > 0.5))::INTEGER AS ones,
       CASE WHEN 2 * count(*) FILTER (WHERE score > 0.5) > count(*) THEN 1 ELSE 0 END AS vote
FROM (SELECT DISTINCT * FROM model_scores) GROUP BY id
"""


def blend_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arithmetic blend for every unlabelled policy; unscored ones get the labelled mean."""
    pol = _policies(spark, data_dir).select("id", "target")
    mean = pol.agg(F.avg("target").alias("_m"))
    test = pol.filter(F.col("target").isNull()).select("id")
    out = attach_one_row(test.join(blend_scores(_scores(spark, data_dir)), "id", "left"), mean)
    return out.select("id", F.coalesce("arithmetic", "_m").alias("target"))


def publish_csv(spark: SparkSession, df: DataFrame, root: str, **options: str) -> str:
    """Write a headed CSV folder of its own for this run, then name it in the file ``<root>/current``.

    That file is replaced in one step, so a reader who follows it always finds a complete output.
    Earlier outputs stay where they are.
    """
    path = f"{root}/run-{uuid.uuid4().hex}/submission.csv"
    df.write.options(header="true", **options).csv(path)
    replace_text_file(spark, f"{root}/current", path)
    return path


def run_write_blend_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blended claim probability of each unlabelled policy, published as a headed CSV (id,target)."""
    sub = blend_submission(spark, data_dir)
    dup = sub.groupBy("id").count().filter(F.col("count") > 1).select("id")
    path = publish_csv(spark, sub.join(dup, "id", "left_anti"), work_path(spark, "blend_submission"))
    sub.join(dup, "id", "left_semi").write.parquet(f"{path.rsplit('/', 1)[0]}/rejected_duplicate_ids")
    return spark.read.schema("id bigint, target double").option("header", "true").csv(path)


WRITE_BLEND_SUBMISSION_SQL = BLEND_CTE + """
SELECT p.id, coalesce(bl.arithmetic, (SELECT avg(target) FROM policies)) AS target
FROM policies p LEFT JOIN bl USING (id) WHERE p.target IS NULL
"""


def run_fold_target_encoding(spark: SparkSession, data_dir: str, key: str = "ps_car_11_cat") -> DataFrame:
    """Out-of-fold smoothed encoding of ps_car_11_cat: each labelled row encoded from other folds."""
    p = _policies(spark, data_dir).select("id", "target", key).join(claim_folds(spark, data_dir), "id")
    enc = E.fold_smoothed_target(p, "fold", key, "target", FOLDS)
    return enc.select("id", "fold", "encoded")


FOLD_TARGET_ENCODING_SQL = CLAIM_FOLDS_CTE + """,
p AS (SELECT policies.id, target, ps_car_11_cat AS k, fold FROM policies JOIN folds USING (id)),
per AS (SELECT fold, k, count(*) AS nf, sum(target)::DOUBLE AS sf FROM p WHERE target IS NOT NULL GROUP BY 1, 2),
tot AS (SELECT k, sum(nf) AS nt, sum(sf) AS st FROM per GROUP BY 1),
ft AS (SELECT fold, sum(nf) AS fn, sum(sf) AS fs FROM per GROUP BY 1),
al AS (SELECT sum(nf) AS an, sum(sf) AS asum FROM per),
lv AS (SELECT per.fold, per.k, nt - nf AS n, st - sf AS s, (asum - fs) / (an - fn) AS prior
       FROM per JOIN tot USING (k) JOIN ft USING (fold), al),
enc AS (SELECT fold, k, CASE WHEN n > 0 THEN (1 / (1 + exp(-(n - 200) / 10.0))) * (s / n)
                             + (1 - 1 / (1 + exp(-(n - 200) / 10.0))) * prior ELSE prior END AS e FROM lv),
full_enc AS (SELECT k, (1 / (1 + exp(-(nt - 200) / 10.0))) * (st / nt)
                       + (1 - 1 / (1 + exp(-(nt - 200) / 10.0))) * (asum / an) AS e FROM tot, al)
SELECT p.id, p.fold, CASE WHEN p.fold IS NOT NULL THEN enc.e ELSE coalesce(full_enc.e, (SELECT asum / an FROM al)) END
       AS encoded
FROM p LEFT JOIN enc ON enc.fold = p.fold AND enc.k = p.k LEFT JOIN full_enc ON full_enc.k = p.k
"""

