"""Reusable operators on small tables the tests build, each checked against a plain-Python answer.

Every table includes odd rows: NULLs, repeated keys, ties and values the parsers must reject.
"""

from __future__ import annotations

import datetime
import math

import pytest

from featureforge.functions import parsing as P
from featureforge.operators import grouping as G
from featureforge.operators import profiling as D


def _rows(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_parse_numeric_formats(spark):
    values = ["12,345", " 7 ", "-", "", "#!N/A", "23%", "46 : 54", "abc", None, "1:0"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    out = df.select("i", P.parse_numeric("s", "thousands").alias("t"), P.parse_numeric("s", "percent").alias("p"),
                    P.parse_numeric("s", "ratio").alias("r"), P.parse_numeric("s").alias("n"))
    got = {r["i"]: r for r in out.collect()}
    assert got[0]["t"] == 12345.0 and got[0]["n"] is None
    assert got[1]["n"] == 7.0 and got[1]["t"] == 7.0
    for i in (2, 3, 4, 7, 8):
        assert got[i]["t"] is None and got[i]["p"] is None and got[i]["n"] is None
    assert math.isclose(got[5]["p"], 0.23)
    assert math.isclose(got[6]["r"], 46 / 54)
    assert got[3]["r"] == 0.0 and got[8]["r"] is None and got[7]["r"] is None
    assert got[9]["r"] is None


def test_parse_code_reads_letters_number_and_count(spark):
    expected = {"K12": ("K", 12, 1), "K7 K8 K9": ("K", 7, 3), "M Q31": ("", 9999, 2), "W": ("", 9999, 1),
                "": ("", 9999, 1), None: ("", 9999, 9999), "b5x": ("b", 5, 1), "D 12": ("", 9999, 2)}
    df = spark.createDataFrame([(v,) for v in expected], "s string")
    letters, number, count = P.parse_code("s")
    assert {r["s"]: tuple(r)[1:] for r in df.select("s", letters, number, count).collect()} == expected


def test_parse_name_takes_first_listed_title(spark):
    # Names made up for the test.
    expected = {"Quillfeather, Capt. Orrin": ("Quillfeather", "Officer"), "Vantongle, Dr. Prof. Ilsabet": ("Vantongle", "Scholar"),
                "Prof, Capt. Someone": ("Prof", "Officer"), ",Brindlemoss,, Tam": ("Brindlemoss", "Other"), None: (None, "Other")}
    df = spark.createDataFrame([(v,) for v in expected], "s string")
    surname, title = P.parse_name("s", {"Prof": "Scholar", "Dr": "Doctor", "Capt": "Officer"})
    assert {r["s"]: tuple(r)[1:] for r in df.select("s", surname, title).collect()} == expected


def test_recode_and_age_filter(spark):
    df = spark.createDataFrame([(1, "Yes", datetime.date(2016, 1, 1)), (2, "No", datetime.date(2013, 12, 31)),
                                (3, None, datetime.date(2014, 1, 2)), (4, "maybe", None)],
                               "i int, s string, d date")
    out = df.select("i", P.recode("s", {"Yes": 1, "No": 0}, -1).alias("flag"))
    assert _rows(out, ["i"]) == [(1, 1), (2, 0), (3, -1), (4, -1)]
    kept = P.within_age(df, "d", "2016-01-01", 730)
    assert sorted(r["i"] for r in kept.collect()) == [1, 3]


@pytest.mark.parametrize("kind,lam", [("log", 0), ("log1p", 0), ("sqrt", 0), ("square", 0), ("boxcox", 0.0),
                                      ("boxcox", 0.25), ("affine", 0)])
def test_target_transforms_invert(spark, kind, lam):
    df = spark.createDataFrame([(0.5,), (1.0,), (80.25,), (None,)], "y double")
    out = df.select("y", P.inverse_target(P.transform_target("y", kind, lam), kind, lam).alias("back")).collect()
    for r in out:
        assert (r["y"] is None and r["back"] is None) or math.isclose(r["y"], r["back"], rel_tol=1e-12)


def test_residual_target_round_trip(spark):
    df = spark.createDataFrame([(1.0e6, 40.0), (2.5e6, 0.0), (None, 12.0)], "y double, size double")
    out = df.select("y", "size", P.residual_target("y", "size", 1000.0).alias("r")).select(
        "y", "r", P.inverse_residual("r", "size", 1000.0).alias("back")).collect()
    assert math.isclose(out[0]["r"], 1.0e6 / 40 - 1000) and math.isclose(out[0]["back"], 1.0e6)
    assert out[1]["r"] is None and out[2]["r"] is None


def test_calendar_keys_use_calendar_year(spark):
    df = spark.createDataFrame([(datetime.date(2016, 1, 1),), (datetime.date(2015, 12, 31),)], "d date")
    got = df.select(P.month_key("d").alias("m"), P.week_key("d").alias("w")).collect()
    # 2016-01-01 lies in ISO week 53 of 2015 but keeps its calendar year.
    assert (got[0]["m"], got[0]["w"]) == (201601, 201653)
    assert (got[1]["m"], got[1]["w"]) == (201512, 201553)


SALES = [("Sony", 10.0), ("Nintendo", 20.0), ("Sega", 1.0), (None, 2.0), ("Atari", 3.0), ("Sony", 5.0)]


def test_collapse_other_keeps_listed_and_totals_the_rest(spark):
    df = spark.createDataFrame(SALES, "publisher string, sales double")
    out = G.collapse_other(df, "publisher", ["Sony", "Nintendo"], ["sales"])
    assert _rows(out, ["publisher"]) == [("Nintendo", 20.0), ("Others", 6.0), ("Sony", 15.0)]


def test_group_mode_prefers_smallest_on_ties(spark):
    rows = [(1, "b"), (1, "a"), (1, "b"), (1, "a"), (1, None), (1, None), (1, None), (2, "z"), (3, None)]
    df = spark.createDataFrame(rows, "u int, aisle string")
    out = G.group_mode(df, ["u"], "aisle")
    assert _rows(out, ["u"]) == [(1, "a"), (2, "z"), (3, None)]


def test_transpose_summary_turns_groups_into_columns(spark):
    df = spark.createDataFrame([("EU", 1.0, 10.0), ("NA", 2.0, 20.0), ("JP", 3.0, None)],
                               "region string, mean double, total double")
    out = G.transpose_summary(df, "region", ["mean", "total"])
    assert out.columns == ["measure", "EU", "JP", "NA"]
    assert _rows(out, ["measure"]) == [("mean", 1.0, 3.0, 2.0), ("total", 10.0, None, 20.0)]
    with pytest.raises(ValueError):
        G.transpose_summary(df, "region", ["mean"], max_groups=2)


def test_key_overlap_and_tagged_union(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y"), (2, "y"), (None, "n")], "id int, v string")
    b = spark.createDataFrame([(2, 1.0), (3, 2.0), (None, 0.0)], "id int, w double")
    shared, only_a, only_b = G.key_overlap(a, b, ["id"])
    assert _rows(shared, ["id"]) == [(None,), (2,)]
    assert _rows(only_a, ["id"]) == [(1,)] and _rows(only_b, ["id"]) == [(3,)]
    both = G.union_tagged({"train": a, "test": b})
    assert both.count() == 7 and set(both.columns) == {"id", "v", "w", "origin"}
    assert G.split_tagged(both, "test").select("id", "w").subtract(b).count() == 0


def test_override_by_key_replaces_only_corrected_values(spark):
    df = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (3, "c", 30), (None, "d", 40)],
                               "k int, s string, n int")
    patch = spark.createDataFrame([(2, "B", None), (3, "C", 31), (3, "C2", 32), (9, "Z", 99), (None, "D", 41)],
                                  "k int, s string, n int")
    out = G.override_by_key(df, patch, ["k"], ["s", "n"])
    assert out.columns == ["k", "s", "n"]
    assert _rows(out, ["n"]) == [(1, "a", 10), (2, "B", 20), (3, "C2", 32), (None, "D", 41)]


def test_count_encode_by_month(spark):
    days = [datetime.date(2014, 1, 3), datetime.date(2014, 1, 20), datetime.date(2014, 2, 1), None]
    df = spark.createDataFrame([(i, d) for i, d in enumerate(days)], "i int, d date")
    out = G.count_encode(df, P.month_key("d"), "month_count")
    assert _rows(out.select("i", "month_count"), ["i"]) == [(0, 2), (1, 2), (2, 1), (3, 1)]


def test_occurrence_number_and_running_total(spark):
    rows = [(1, 5, 1, 2.0), (1, 5, 3, None), (1, 5, 2, 1.0), (1, 6, 1, 4.0), (2, 5, 1, 3.0), (1, 5, 4, 1.5)]
    df = spark.createDataFrame(rows, "u int, p int, n int, x double")
    out = G.running_total(G.occurrence_number(df, ["u", "p"], ["n"]), ["u", "p"], ["n"], "x")
    got = {(r["u"], r["p"], r["n"]): (r["occurrence"], r["x_cumsum"]) for r in out.collect()}
    assert got[(1, 5, 1)] == (1, 2.0) and got[(1, 5, 2)] == (2, 3.0)
    assert got[(1, 5, 3)] == (3, None) and got[(1, 5, 4)] == (4, 4.5)
    assert got[(1, 6, 1)] == (1, 4.0) and got[(2, 5, 1)] == (1, 3.0)


def test_drop_sparse_columns_keeps_protected(spark):
    df = spark.createDataFrame([(1, None, None, 1.0), (2, None, 3.0, None), (3, 1.0, None, 2.0), (4, None, 5.0, 1.0)],
                               "id int, mostly_missing double, half double, protected double")
    narrowed, dropped = D.drop_sparse_columns(df, ["mostly_missing", "half", "protected"], 0.5, keep=["protected"])
    assert dropped == ["mostly_missing"]
    assert narrowed.columns == ["id", "half", "protected"]
    _, none = D.drop_sparse_columns(df, ["half"], 0.5)
    assert none == []


def test_role_selection_frequencies_and_group_max(spark):
    df = spark.createDataFrame([(1, "a", 1.0, 3), (1, "b", 2.0, 3), (2, "a", None, 1), (2, None, 5.0, 1)],
                               "user_id int, ps_car_cat string, ps_reg double, n_items int")
    assert G.select_by_role(df, dtype="int") == ["user_id", "n_items"]
    assert G.select_by_role(df, prefix="ps_", exclude=["ps_reg"]) == ["ps_car_cat"]
    assert G.select_by_role(df, contains="cat") == ["ps_car_cat"]
    freq = G.frequency_table(df, ["ps_car_cat"])
    assert _rows(freq, ["ps_car_cat"]) == [(None, 1, 0.25), ("a", 2, 0.5), ("b", 1, 0.25)]
    flagged = G.flag_group_max(df, ["user_id"], "n_items")
    assert all(r["is_max_n_items"] for r in flagged.collect())
    flagged = G.flag_group_max(df, ["user_id"], "ps_reg")
    assert _rows(flagged.select("user_id", "ps_reg", "is_max_ps_reg"), ["user_id", "ps_reg"]) == [
        (1, 1.0, False), (1, 2.0, True), (2, None, False), (2, 5.0, True)]


def test_top_k_breakdown_splits_the_top_totals(spark):
    rows = [("Wii", "NA", 10.0), ("Wii", "EU", 5.0), ("DS", "NA", 7.0), ("DS", "JP", 7.0), ("PS", "EU", 13.0),
            ("GB", "JP", 1.0), (None, "NA", 100.0)]
    df = spark.createDataFrame(rows, "platform string, region string, sales double")
    out = G.top_k_breakdown(df, "platform", "region", "sales", 2)
    # Totals: Wii 15, DS 14, PS 13, GB 1; a NULL platform is not an entity.
    assert _rows(out, ["platform", "region"]) == [("DS", "JP", 7.0), ("DS", "NA", 7.0), ("Wii", "EU", 5.0),
                                                  ("Wii", "NA", 10.0)]


def test_keys_lists_and_calendar(spark):
    df = spark.createDataFrame([(1, 2.345, "ai, ml,,robotics ", datetime.datetime(2016, 1, 3, 14, 5)),
                                (2, None, None, datetime.datetime(2015, 7, 1, 0, 0))],
                               "i int, x double, tags string, t timestamp")
    cal = P.calendar_features("t")
    out = df.select("i", P.composite_key(["i", "x"], "_", 1).alias("k"),
                    P.delimited_list("tags").alias("tags"), *[v.alias(k) for k, v in cal.items()])
    r = {row["i"]: row for row in out.collect()}
    assert r[1]["k"] == "1_2.3" and r[2]["k"] == "2"
    assert r[1]["tags"] == ["ai", "ml", "robotics"] and r[2]["tags"] == []
    assert (r[1]["year"], r[1]["month"], r[1]["day"], r[1]["hour"]) == (2016, 1, 3, 14)
    assert (r[1]["iso_week"], r[1]["weekday"], r[1]["weekday_name"], r[1]["quarter"]) == (53, 6, "Sunday", "2016Q1")
    assert (r[2]["weekday"], r[2]["weekday_name"], r[2]["quarter"]) == (2, "Wednesday", "2015Q3")


def test_prediction_set_pivots_one_column_per_file(spark):
    import os
    import tempfile

    from featureforge.sources.tables import read_prediction_set

    folder = tempfile.mkdtemp(prefix="ff-preds-")
    files = {"xgb_fold.csv": [(1, 0.1), (2, 0.2), (3, 0.3)], "lgb.v2.csv": [(1, 0.5), (3, 0.7)], "nn.csv": []}
    for name, rows in files.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("id,target\n" + "".join(f"{i},{s}\n" for i, s in rows))
    out = read_prediction_set(spark, folder, score_col="target")
    assert out.columns == ["id", "lgb.v2", "nn", "xgb_fold"]
    assert _rows(out, ["id"]) == [(1, 0.5, None, 0.1), (2, None, None, 0.2), (3, 0.7, None, 0.3)]
