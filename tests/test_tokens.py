"""Token-normalisation jobs against their DuckDB statements, on the regular and odd tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import compare_with_sql, data_dir, odd_dir
from featureforge.functions import spoken as S
from featureforge.plans import tokens as T

CASES = [
    (T.run_ingest_token_corpus, T.INGEST_TOKEN_CORPUS_SQL),
    (T.run_token_change_rate_by_class, T.TOKEN_CHANGE_RATE_BY_CLASS_SQL),
    (T.run_learn_replacements, T.LEARN_REPLACEMENTS_SQL),
    (T.run_dictionary_normalize_accuracy, T.DICTIONARY_NORMALIZE_ACCURACY_SQL),
    (T.run_conflicting_token_outputs, T.CONFLICTING_TOKEN_OUTPUTS_SQL),
    (T.run_token_context_features, T.TOKEN_CONTEXT_FEATURES_SQL),
]


@pytest.mark.parametrize("func,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, func, sql):
    compare_with_sql(spark, func, sql, data_dir())


@pytest.mark.parametrize("func,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql_on_odd_tables(spark, func, sql):
    folder = odd_dir()
    if folder is None:
        pytest.skip("no odd tables next to the test data")
    compare_with_sql(spark, func, sql, folder)


def test_tab_separated_shards_round_trip(spark):
    # Made-up shard rows: a same-as-input marker, a silence marker, a sentence end, a repeated key,
    # leading blanks that must survive, and a NULL class.
    rows = [
        "sentence_id\ttoken_id\tclass\tbefore\tafter",
        "1\t0\tPLAIN\t  Hello\t<self>",
        "1\t1\tPUNCT\t,\tsil",
        "1\t2\tCARDINAL\t12\ttwelve",
        "1\t3\tPUNCT\t<eos>\t<eos>",
        "2\t0\t\tÉté\tété",
        "2\t0\t\tÉté\tété",
    ]
    folder = tempfile.mkdtemp(prefix="ff-shards-")
    with open(os.path.join(folder, "part-0.tsv"), "w", encoding="utf-8") as f:
        f.write("\n".join(rows[:4]) + "\n")
    with open(os.path.join(folder, "part-1.tsv"), "w", encoding="utf-8") as f:
        f.write("\n".join([rows[0]] + rows[4:]) + "\n")
    out = T.write_token_table(T.read_token_shards(spark, folder), os.path.join(folder, "out"))
    got = sorted(tuple(r) for r in out.collect())
    assert got == [(1, 0, "PLAIN", "  Hello", "  Hello"), (1, 1, "PUNCT", ",", ","), (1, 2, "CARDINAL", "12", "twelve"),
                   (2, 0, None, "Été", "été")]
    assert spark.read.parquet(os.path.join(folder, "out", "rejected")).count() == 1


def test_class_rules_on_made_up_values(spark):

    cases = {("CARDINAL", "268,685"): "two hundred sixty eight thousand six hundred eighty five",
             ("CARDINAL", "-12"): "minus twelve", ("CARDINAL", "1000000"): "one million",
             ("DATE", "1915"): "nineteen fifteen", ("DATE", "2005"): "twenty o five",
             ("ORDINAL", "21st"): "twenty first", ("ORDINAL", "40th"): "fortieth",
             ("LETTERS", "A.B.C."): "a b c", ("DIGIT", "007"): "zero zero seven",
             ("DECIMAL", "3.14"): "three point one four", ("MONEY", "$3.50"): "three dollars fifty cents",
             ("MEASURE", "5 kg"): "five kilograms", ("FRACTION", "2/5"): "two fifths",
             ("TELEPHONE", "0-800 12"): "zero sil eight zero zero sil one two",
             ("ELECTRONIC", "a.b/c"): "a dot b slash c", ("CARDINAL", "12a"): None}
    df = spark.createDataFrame(list(cases), "c string, t string")
    got = {(r.c, r.t): r.o for r in df.select("c", "t", S.by_class(F.col("c"), F.col("t")).alias("o")).collect()}
    assert got == cases


def _held_out_correct(frame):
    test = frame.filter("split = 'test'")
    return test.filter("predicted = after").count(), test.count()


def test_normalizers_keep_every_token_and_beat_copying_on_held_out_sentences(spark):
    folder = data_dir()
    t = T.tokens(spark, folder)
    n = t.count()
    for run in (T.run_normalize_by_class, T.run_normalize_by_pattern):
        out = run(spark, folder)
        assert out.count() == n
        assert out.select("sentence_id", "token_id").distinct().count() == n
        correct, total = _held_out_correct(out)
        copied = t.filter(T.is_test_sentence(t.sentence_id) & (t.after == t.before)).count()
        assert correct >= copied, (run.__name__, correct, copied, total)


def test_class_rules_add_to_dictionary_accuracy(spark):
    folder = data_dir()
    dict_only = T.run_dictionary_normalize_accuracy(spark, folder).filter("class = '*ALL*'").first()
    correct, total = _held_out_correct(T.run_normalize_by_class(spark, folder))
    assert total == dict_only["tokens"]
    assert correct >= dict_only["correct"]


def test_token_class_model_beats_majority_class(spark):
    folder = data_dir()
    t = T.tokens(spark, folder)
    pred = T.run_token_class_model(spark, folder)
    test = t.filter(T.is_test_sentence(t.sentence_id))
    assert pred.count() == test.count()
    acc = T.token_class_accuracy(pred, t).filter("class IS NOT NULL").toPandas()
    overall = acc["correct"].sum() / acc["tokens"].sum()
    majority = acc["tokens"].max() / acc["tokens"].sum()
    assert overall > majority


def test_normalization_accuracy_counts_held_out_hits(spark):
    folder = data_dir()
    acc = T.run_normalization_accuracy(spark, folder).toPandas()
    assert set(acc["normalizer"]) == {"by_class", "by_pattern"}
    for name, run in (("by_class", T.run_normalize_by_class), ("by_pattern", T.run_normalize_by_pattern)):
        out = run(spark, folder).filter("split = 'test'").toPandas()
        hit = out["predicted"] == out["after"]
        want = out.assign(hit=hit).groupby(["class", "method"], dropna=False)["hit"].agg(["size", "sum"])
        got = acc[acc["normalizer"] == name].set_index(["class", "method"])
        assert len(got) == len(want)
        for key, row in want.iterrows():
            g = got.loc[key]
            assert g["tokens"] == row["size"] and g["correct"] == row["sum"]
            assert abs(g["accuracy"] - row["sum"] / row["size"]) < 1e-12


def test_token_class_accuracy_covers_every_held_out_token(spark):
    folder = data_dir()
    t = T.tokens(spark, folder)
    acc = T.run_token_class_accuracy(spark, folder).toPandas()
    assert acc["tokens"].sum() == t.filter(T.is_test_sentence(t.sentence_id)).count()
    assert (acc["correct"] <= acc["tokens"]).all()
    labelled = acc[acc["class"].notna()]
    assert labelled["correct"].sum() / labelled["tokens"].sum() > labelled["tokens"].max() / labelled["tokens"].sum()


def test_shards_keep_a_quote_token(spark, tmp_path):
    # Made-up shard whose second token is a lone double quote.
    rows = ["sentence_id\ttoken_id\tclass\tbefore\tafter", "1\t0\tPLAIN\ta\ta", '1\t1\tPUNCT\t"\tsil', "1\t2\tPLAIN\tb\tb"]
    (tmp_path / "part.tsv").write_text("\n".join(rows) + "\n")
    found = T.read_token_shards(spark, str(tmp_path)).sort("token_id").collect()
    assert [(r["before"], r["after"]) for r in found] == [("a", "a"), ('"', "sil"), ("b", "b")]


def test_dates_times_addresses_and_roman_numerals(spark):
    cases = {
        ("DATE", "1968"): "nineteen sixty eight", ("DATE", "1905"): "nineteen o five", ("DATE", "1900"): "nineteen hundred",
        ("DATE", "2000"): "twenty hundred", ("DATE", "1010"): "ten ten", ("DATE", "September 14, 1968"): "september fourteenth nineteen sixty eight",
        ("DATE", "May 31, 2020"): "may thirty first twenty twenty", ("DATE", "1990s"): "nineteen nineties", ("DATE", "May 32, 2020"): None,
        ("TIME", "3:30"): "three thirty", ("TIME", "3:05"): "three o five", ("TIME", "12:00"): "twelve", ("TIME", "3:60"): None,
        ("ADDRESS", "1049 Bekain St"): "one zero four nine bekain street", ("ADDRESS", "7 Two Names St"): None,
        ("ORDINAL", "XIV"): "the fourteenth", ("ORDINAL", "XIVth"): "fourteenth", ("ORDINAL", "MMM"): "the three thousandth",
        ("ORDINAL", "MCMXC"): "the one thousand nine hundred ninetieth", ("ORDINAL", "IIII"): None, ("ORDINAL", "th"): None, ("ORDINAL", ""): None,
        ("MONEY", "$1"): "one dollar", ("MONEY", "£3.50"): "three pounds fifty pence", ("MONEY", "£2.01"): "two pounds one penny",
        ("MONEY", "$1 million"): "one million dollars", ("MEASURE", "1 km"): "one kilometer", ("MEASURE", "1 mph"): "one mile per hour",
        ("MEASURE", "1 ft"): "one foot", ("MEASURE", "2 sq mi"): "two square miles", ("CARDINAL", "1" + "0" * 18): "one quintillion",
        ("CARDINAL", "7" * 37): " ".join(["seven"] * 37),
    }
    df = spark.createDataFrame([(c, t) for c, t in cases], "c string, t string")
    assert {(r.c, r.t): r.o for r in df.select("c", "t", S.by_class(F.col("c"), F.col("t")).alias("o")).collect()} == cases
    decade = spark.createDataFrame([("1990s",)], "t string").select(S.by_pattern(F.col("t")).alias("o")).first()
    assert decade["o"] == "nineteen nineties"


def test_rules_agree_with_the_table(spark):
    found = T.run_speak_dates_times_addresses(spark, data_dir()).toPandas()
    table = spark.read.parquet(f"{data_dir()}/spoken_tokens.parquet").toPandas()
    expected = table[table["class"].isin(["DATE", "TIME", "ADDRESS"])]
    assert len(found) == len(expected) and found["agrees"].mean() > 0.97
    merged = found.merge(table, on=["sentence_id", "token_id"])
    assert ((merged["spoken"] == merged["after"]) == merged["agrees"]).all()


def test_corrections_follow_the_predicted_class(spark):
    test = spark.createDataFrame([(5, 0, "IV"), (5, 1, "12 km"), (10, 0, 'a "b"'), (10, 1, "IV")], "sentence_id long, token_id int, before string")
    classes = spark.createDataFrame([(5, 0, "ORDINAL"), (5, 1, "PLAIN"), (10, 0, "PLAIN"), (10, 1, "PLAIN")], "sentence_id long, token_id int, predicted string")
    known = spark.createDataFrame([("ORDINAL", "IV", "the fourth"), ("all", "IV", "four"), ("PLAIN", "iv", "no")], "scope string, before string, after string")
    found = {(r.sentence_id, r.token_id): (r.base, r.after, r.corrected) for r in T.corrected_forms(test, classes, known).collect()}
    assert found == {(5, 0): ("IV", "the fourth", True), (5, 1): ("twelve kilometers", "twelve kilometers", False),
                     (10, 0): ('a "b"', 'a "b"', False), (10, 1): ("IV", "IV", False)}


def test_corrected_submission_covers_held_out_tokens(spark):
    folder = data_dir("sf0.001")
    found = T.run_corrected_token_submission(spark, folder).toPandas().set_index("id")
    table = T.tokens(spark, folder).toPandas().query("sentence_id % 5 == 0")
    given = dict(zip(table["sentence_id"].astype(str) + "_" + table["token_id"].astype(str), table["after"]))
    assert set(found.index) == set(given) and found["corrected"].any()
    right = [(found[c] == [given[i] for i in found.index]).mean() for c in ("base", "after")]
    assert right[1] > right[0]
    assert (found.loc[~found["corrected"], "after"] == found.loc[~found["corrected"], "base"]).all()
