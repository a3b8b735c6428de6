"""Written-to-spoken token jobs over ``spoken_tokens``: the token table, dictionaries and features.

Each row is one token of a sentence: its semiotic class, the written form (``before``) and the
spoken form (``after``). Frequent written tokens (punctuation, short words) hold a large share
of the rows; every dictionary is built from per-(before, after) counts, so a hot token is
pre-aggregated map-side before its group is shuffled, and joins against a dictionary rely on
AQE's skew-join split for hot keys rather than on broadcasting a dictionary that grows with
the corpus. Sentences are short, so windows over one sentence stay small.

``run_*`` functions take a session and the table folder; ``*_SQL`` constants state the same
results in DuckDB SQL for the test suite.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureforge.functions import spoken as S
from featureforge.functions.columns import join_null_safe
from featureforge.plans.claims import publish_csv
from featureforge.session import run_path
from featureforge.sources.tables import SCHEMAS, read_csv_table, read_table

# Spoken forms meaning "same as the written form".
SAME_AS_INPUT = ["<self>", "sil"]
END_OF_SENTENCE = "<eos>"
TEST_MODULUS = 5
ALL_CLASSES = "*ALL*"
CODE_WIDTH = 10

TOKEN_KEY = ["sentence_id", "token_id"]
TOKEN_COLUMNS = ["sentence_id", "token_id", "class", "before", "after"]


def tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "spoken_tokens")


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated shards with a header, under the declared schema; text is not trimmed."""
    df = read_csv_table(spark, path, SCHEMAS["spoken_tokens"], sep="\t", quote="")
    return df.select(*TOKEN_COLUMNS)


def clean_tokens(raw: DataFrame) -> DataFrame:
    """Same-as-input markers replaced by the written form; end-of-sentence rows dropped."""
    after = F.when(F.col("after").isin(*SAME_AS_INPUT), F.col("before")).otherwise(F.col("after"))
    return raw.filter(F.col("before").isNull() | (F.col("before") != END_OF_SENTENCE)) \
        .select("sentence_id", "token_id", "class", "before", after.alias("after"))


def write_token_table(raw: DataFrame, out_dir: str) -> DataFrame:
    """Keep one row per (sentence_id, token_id); extra copies go to ``rejected``; write the table."""
    spark = raw.sparkSession
    w = Window.partitionBy(*TOKEN_KEY).orderBy("class", "before", "after")
    numbered = raw.withColumn("_n", F.row_number().over(w))
    numbered.filter(F.col("_n") > 1).drop("_n").write.mode("overwrite").parquet(f"{out_dir}/rejected")
    clean_tokens(numbered.filter(F.col("_n") == 1).drop("_n")).write.mode("overwrite").parquet(f"{out_dir}/tokens")
    return spark.read.parquet(f"{out_dir}/tokens").select(*TOKEN_COLUMNS)


def run_ingest_token_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean token table: one row per token, markers resolved, sentence ends dropped."""
    return write_token_table(tokens(spark, data_dir), run_path(spark, "token_corpus"))


INGEST_TOKEN_CORPUS_SQL = """
SELECT sentence_id, token_id, class, before, CASE WHEN after IN ('<self>', 'sil') THEN before ELSE after END AS after
FROM spoken_tokens WHERE before <> '<eos>'
QUALIFY row_number() OVER (PARTITION BY sentence_id, token_id ORDER BY class, before, after) = 1
"""


def run_token_change_rate_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens, corpus share, changed tokens and changed rate per class (NULL class its own row)."""
    t = tokens(spark, data_dir)
    per = t.groupBy("class").agg(F.count(F.lit(1)).alias("tokens"),
                                 F.count_if(F.col("after") != F.col("before")).alias("changed"))
    total = F.sum("tokens").over(Window.partitionBy())
    # One row per class: the share's window runs over that small aggregate.
    return per.select("class", F.col("tokens").cast("long"), (F.col("tokens") / total).alias("share"),
                      F.col("changed").cast("long"), (F.col("changed") / F.col("tokens")).alias("changed_rate"))


TOKEN_CHANGE_RATE_BY_CLASS_SQL = """
SELECT class, count(*) AS tokens, count(*) / sum(count(*)) OVER () AS share,
       count(*) FILTER (WHERE after <> before) AS changed,
       (count(*) FILTER (WHERE after <> before)) / count(*)::DOUBLE AS changed_rate
FROM spoken_tokens GROUP BY class
"""


def learn_dictionary(t: DataFrame, by_class: bool = True) -> DataFrame:
    """(scope, before, after, count, total, forms): the most frequent spoken form per written form.

    scope 'all' ignores the class; with ``by_class`` every non-NULL class is a scope too. Ties
    go to the smallest spoken form by code point.
    """
    scopes = F.array(F.lit("all"), F.col("class")) if by_class else F.array(F.lit("all"))
    s = t.select(F.explode(F.filter(scopes, lambda x: x.isNotNull())).alias("scope"), "before", "after")
    pairs = s.groupBy("scope", "before", "after").agg(F.count(F.lit(1)).alias("count"))
    best = F.min_by(F.struct("after", "count"), F.struct(-F.col("count"), F.col("after")))
    d = pairs.groupBy("scope", "before").agg(best.alias("_b"), F.sum("count").alias("total"),
                                             F.count(F.lit(1)).alias("forms"))
    return d.select("scope", "before", F.col("_b.after").alias("after"), F.col("_b.count").cast("long").alias("count"),
                    F.col("total").cast("long"), F.col("forms").cast("int"))


def run_learn_replacements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent spoken form of each written token, overall and within each class."""
    return learn_dictionary(tokens(spark, data_dir))


def _dictionary_sql(source: str, by_class: bool = True) -> str:
    scopes = "SELECT 'all' AS scope, before, after FROM {s}" + (
        " UNION ALL SELECT class, before, after FROM {s} WHERE class IS NOT NULL" if by_class else "")
    return f"""
sc AS ({scopes.format(s=source)}),
pc AS (SELECT scope, before, after, count(*) AS count FROM sc GROUP BY ALL),
dict AS (SELECT scope, before, after, count, sum(count) OVER (PARTITION BY scope, before)::BIGINT AS total,
                (count(*) OVER (PARTITION BY scope, before))::INTEGER AS forms
         FROM pc QUALIFY row_number() OVER (PARTITION BY scope, before ORDER BY count DESC, after) = 1)
"""


LEARN_REPLACEMENTS_SQL = "WITH " + _dictionary_sql("spoken_tokens") + "SELECT * FROM dict"


def is_test_sentence(sentence_id: Column) -> Column:
    return F.pmod(sentence_id, F.lit(TEST_MODULUS)) == 0


def dictionary_accuracy(train: DataFrame, test: DataFrame) -> DataFrame:
    """Per class of the test tokens and overall ('*ALL*'): tokens, correct, accuracy, covered."""
    d = learn_dictionary(train, by_class=False).select("before", F.col("after").alias("_pred"))
    j = test.join(d, "before", "left")
    pred = F.coalesce("_pred", "before")
    r = j.rollup("class").agg(F.count(F.lit(1)).alias("tokens"), F.count_if(pred == F.col("after")).alias("correct"),
                              F.count_if(F.col("_pred").isNotNull()).alias("covered"),
                              F.grouping("class").alias("_g"))
    return r.select(F.when(F.col("_g") == 1, F.lit(ALL_CLASSES)).otherwise(F.col("class")).alias("class"),
                    F.col("tokens").cast("long"), F.col("correct").cast("long"),
                    (F.col("correct") / F.col("tokens")).alias("accuracy"), F.col("covered").cast("long"))


def run_dictionary_normalize_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of a dictionary learned on 4 of 5 sentences (by id) on the fifth."""
    t = tokens(spark, data_dir)
    return dictionary_accuracy(t.filter(~is_test_sentence(F.col("sentence_id"))),
                               t.filter(is_test_sentence(F.col("sentence_id"))))


DICTIONARY_NORMALIZE_ACCURACY_SQL = """
WITH tr AS (SELECT * FROM spoken_tokens WHERE sentence_id % 5 <> 0),
te AS (SELECT * FROM spoken_tokens WHERE sentence_id % 5 = 0),""" + _dictionary_sql("tr", by_class=False) + """,
j AS (SELECT te.class, te.after, dict.after AS pred_hit, coalesce(dict.after, te.before) AS pred
      FROM te LEFT JOIN dict USING (before))
SELECT class, count(*) AS tokens, count(*) FILTER (WHERE pred = after) AS correct,
       (count(*) FILTER (WHERE pred = after)) / count(*)::DOUBLE AS accuracy,
       count(pred_hit) AS covered FROM j GROUP BY class
UNION ALL
SELECT '*ALL*', count(*), count(*) FILTER (WHERE pred = after), (count(*) FILTER (WHERE pred = after)) / count(*)::DOUBLE,
       count(pred_hit) FROM j
"""


def run_conflicting_token_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token rows whose spoken form differs from the usual one of their written form."""
    t = tokens(spark, data_dir)
    d = learn_dictionary(t, by_class=False).select("before", F.col("after").alias("usual"))
    return t.join(d, "before").filter(F.col("after") != F.col("usual")) \
        .select("sentence_id", "token_id", "before", "after", "usual")


CONFLICTING_TOKEN_OUTPUTS_SQL = "WITH " + _dictionary_sql("spoken_tokens", by_class=False) + """
SELECT t.sentence_id, t.token_id, t.before, t.after, dict.after AS usual
FROM spoken_tokens t JOIN dict USING (before) WHERE t.after <> dict.after
"""


def code_row(text: Column, width: int = CODE_WIDTH) -> Column:
    """Code points of the first ``width`` characters, padded with 0."""
    n = F.length(text)
    return F.transform(F.sequence(F.lit(1), F.lit(width)),
                       lambda i: F.when(i <= n, F.ascii(F.substring(text, i, 1))).otherwise(F.lit(0)).cast("int"))


def context_features(t: DataFrame, width: int = CODE_WIDTH) -> DataFrame:
    """[-1, previous, -1, current, -1, next, -1] code rows per token, zeros at sentence ends."""
    w = Window.partitionBy("sentence_id").orderBy("token_id")
    zeros = F.array_repeat(F.lit(0), width)
    sep = F.array(F.lit(-1))
    rows = t.select("sentence_id", "token_id", code_row(F.col("before"), width).alias("_c"))
    prev = F.coalesce(F.lag("_c").over(w), zeros)
    nxt = F.coalesce(F.lead("_c").over(w), zeros)
    return rows.select("sentence_id", "token_id",
                       F.concat(sep, prev, sep, F.col("_c"), sep, nxt, sep).alias("features"))


def run_token_context_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """34 integers per token: code points of the previous, current and next written forms."""
    return context_features(tokens(spark, data_dir))


TOKEN_CONTEXT_FEATURES_SQL = """
WITH c AS (SELECT sentence_id, token_id,
                  list_transform(range(1, 11), lambda i: CASE WHEN i <= length(before)
                                                         THEN unicode(substr(before, i, 1)) ELSE 0 END)::INTEGER[]
                  AS code FROM spoken_tokens),
w AS (SELECT sentence_id, token_id, code,
             coalesce(lag(code) OVER (PARTITION BY sentence_id ORDER BY token_id), [0,0,0,0,0,0,0,0,0,0]) AS prev,
             coalesce(lead(code) OVER (PARTITION BY sentence_id ORDER BY token_id), [0,0,0,0,0,0,0,0,0,0]) AS nxt
      FROM c)
SELECT sentence_id, token_id, list_concat([-1], prev, [-1], code, [-1], nxt, [-1])::INTEGER[] AS features FROM w
"""


def run_speak_dates_times_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens that are dates, times, street addresses or Roman ordinals, spoken by rule.

    ``agrees`` tells whether the rule gives the spoken form of the table. Tokens of these classes that
    are written otherwise have no row.
    """
    text, cls = F.col("before"), F.col("class")
    spoken = (F.when(cls == "DATE", F.coalesce(S.year(text), S.written_date(text))).when(cls == "TIME", S.clock_time(text))
              .when(cls == "ADDRESS", S.street_address(text)).when(cls == "ORDINAL", S.roman_ordinal(text)))
    rows = tokens(spark, data_dir).filter(cls.isin("DATE", "TIME", "ADDRESS", "ORDINAL")).withColumn("spoken", spoken)
    return rows.filter(F.col("spoken").isNotNull()).select(
        *TOKEN_KEY, "class", "before", "spoken", F.coalesce(F.col("spoken") == F.col("after"), F.lit(False)).alias("agrees"))


def _normalize(t: DataFrame, rule, by_class_scope: bool) -> DataFrame:
    """Dictionary (learned on training sentences) first, then ``rule`` on the distinct misses.

    The rule runs once per distinct (class, written form) that the dictionary misses, and the
    result is joined back, so repeated tokens are verbalised once.
    """
    train = t.filter(~is_test_sentence(F.col("sentence_id")))
    d = learn_dictionary(train, by_class=by_class_scope)
    hits_all = d.filter(F.col("scope") == "all").select("before", F.col("after").alias("_all"))
    j = t.join(hits_all, "before", "left")
    if by_class_scope:
        hits_cls = d.filter(F.col("scope") != "all").select(F.col("scope").alias("class"), "before",
                                                           F.col("after").alias("_cls"))
        j = j.join(hits_cls, ["class", "before"], "left").withColumn("_hit", F.coalesce("_cls", "_all"))
    else:
        j = j.withColumn("_hit", F.col("_all"))
    misses = j.filter(F.col("_hit").isNull()).select("class", "before").distinct()
    ruled = misses.withColumn("_rule", rule(F.col("class"), F.col("before")))
    out = join_null_safe(j, ruled, ["class", "before"], "left")
    method = F.when(F.col("_hit").isNotNull(), "dictionary").when(F.col("_rule").isNotNull(), "rule") \
        .otherwise("unchanged")
    return out.select("sentence_id", "token_id", "class", "before", "after",
                      F.coalesce("_hit", "_rule", "before").alias("predicted"), method.alias("method"),
                      F.when(is_test_sentence(F.col("sentence_id")), "test").otherwise("train").alias("split"))


def run_normalize_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spoken form per token: dictionary hit (class, then overall), else the class's rule, else unchanged."""
    return _normalize(tokens(spark, data_dir), S.by_class, by_class_scope=True)


def run_normalize_by_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spoken form per token without classes: dictionary hit, else number, unit and money patterns."""
    return _normalize(tokens(spark, data_dir), lambda _cls, text: S.by_pattern(text), by_class_scope=False)


def normalization_accuracy(normalized: DataFrame) -> DataFrame:
    """Held-out accuracy of a normaliser's output per class and method, on the test sentences."""
    test = normalized.filter(F.col("split") == "test")
    return test.groupBy("class", "method").agg(
        F.count(F.lit(1)).alias("tokens"), F.count_if(F.col("predicted") == F.col("after")).alias("correct")) \
        .withColumn("accuracy", F.col("correct") / F.col("tokens"))


def run_normalization_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of both normalisers per class and method (dictionary, rule, unchanged)."""
    t = tokens(spark, data_dir)
    by_class = normalization_accuracy(_normalize(t, S.by_class, by_class_scope=True))
    by_pattern = normalization_accuracy(
        _normalize(t, lambda _cls, text: S.by_pattern(text), by_class_scope=False))
    cols = ["normalizer", "class", "method", "tokens", "correct", "accuracy"]
    return by_class.withColumn("normalizer", F.lit("by_class")).select(*cols).unionByName(
        by_pattern.withColumn("normalizer", F.lit("by_pattern")).select(*cols))


def fit_token_class_model(features: DataFrame, labels: DataFrame, seed: int = 7, trees: int = 60, depth: int = 12):
    """Random forest of the token class on the context features of training sentences.

    Returns (model, class names by label index). Spark's boosted trees are binary only, so the
    multi-class model is a forest.
    """
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import StringIndexer
    from pyspark.ml.functions import array_to_vector

    train = features.join(labels, TOKEN_KEY).filter(F.col("class").isNotNull() &
                                                    ~is_test_sentence(F.col("sentence_id")))
    train = train.select(array_to_vector(F.col("features").cast("array<double>")).alias("x"), "class")
    indexer = StringIndexer(inputCol="class", outputCol="y", stringOrderType="alphabetAsc").fit(train)
    forest = RandomForestClassifier(featuresCol="x", labelCol="y", numTrees=trees, maxDepth=depth, seed=seed,
                                    maxBins=64)
    model = forest.fit(indexer.transform(train))
    return model, list(indexer.labels)


def predict_token_classes(model, names: list[str], features: DataFrame) -> DataFrame:
    from pyspark.ml.functions import array_to_vector

    x = features.select(*TOKEN_KEY, array_to_vector(F.col("features").cast("array<double>")).alias("x"))
    scored = model.transform(x)
    lookup = F.array(*[F.lit(n) for n in names])
    return scored.select(*TOKEN_KEY, F.element_at(lookup, F.col("prediction").cast("int") + 1).alias("predicted"))


def run_token_class_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class of every token of the test sentences (sentence_id mod 5 = 0)."""
    t = tokens(spark, data_dir)
    feats = context_features(t)
    model, names = fit_token_class_model(feats, t.select(*TOKEN_KEY, "class"))
    test = feats.filter(is_test_sentence(F.col("sentence_id")))
    return predict_token_classes(model, names, test)


def token_class_accuracy(predicted: DataFrame, t: DataFrame) -> DataFrame:
    """Per true class of the test tokens: tokens, correct predictions and accuracy."""
    j = predicted.join(t.select(*TOKEN_KEY, "class"), TOKEN_KEY)
    return j.groupBy("class").agg(F.count(F.lit(1)).alias("tokens"),
                                  F.count_if(F.col("predicted") == F.col("class")).alias("correct")) \
        .withColumn("accuracy", F.col("correct") / F.col("tokens"))


def run_token_class_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per true class of the held-out tokens: tokens, correct class predictions and accuracy."""
    t = tokens(spark, data_dir)
    return token_class_accuracy(run_token_class_model(spark, data_dir), t)


def corrected_forms(test: DataFrame, predicted: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Spoken forms by rule, replaced where the dictionary knows the written form in the predicted class.

    ``test`` has token keys and ``before``, ``predicted`` their classes. The rule runs once per distinct
    written form. A token keeps its written form where no pattern applies.
    """
    forms = test.select("before").distinct().withColumn("base", F.coalesce(S.by_pattern(F.col("before")), "before"))
    rows = test.join(predicted.withColumnRenamed("predicted", "class"), TOKEN_KEY)
    corrections = dictionary.filter(F.col("scope") != "all").select(F.col("scope").alias("class"), "before", F.col("after").alias("correction"))
    return join_null_safe(rows, forms, ["before"], "left").join(corrections, ["class", "before"], "left").select(
        *TOKEN_KEY, "class", "before", "base", F.coalesce("correction", "base").alias("after"), F.col("correction").isNotNull().alias("corrected"))


def run_corrected_token_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spoken form of every held-out token from its written form alone, published as a headed CSV (id,after).

    Classes and corrections are learned from the other sentences. The shares of right forms before and
    after the corrections go to ``<work>/corrected_token_submission/<run>/report``.
    """
    base = run_path(spark, "corrected_token_submission")
    t = tokens(spark, data_dir)
    held_out = is_test_sentence(F.col("sentence_id"))
    test = t.filter(held_out).dropDuplicates(TOKEN_KEY)
    corrected_forms(test.select(*TOKEN_KEY, "before"), run_token_class_model(spark, data_dir).dropDuplicates(TOKEN_KEY),
                    learn_dictionary(t.filter(~held_out))).write.parquet(f"{base}/forms")
    found = spark.read.parquet(f"{base}/forms")
    right = found.join(test.select(*TOKEN_KEY, F.col("after").alias("given")), TOKEN_KEY)
    right.agg(F.count(F.lit(1)).alias("tokens"), F.avg((F.col("base") == F.col("given")).cast("int")).alias("right_before"),
              F.avg((F.col("after") == F.col("given")).cast("int")).alias("right_after")).write.parquet(f"{base}/report")
    rows = found.select(F.concat_ws("_", "sentence_id", "token_id").alias("id"), "class", "before", "base", "after", "corrected")
    publish_csv(spark, rows.select("id", "after"), base, quoteAll="true", escape='"')
    return rows
