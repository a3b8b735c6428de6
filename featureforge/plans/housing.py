"""Housing-sale jobs over ``dwellings`` and the daily ``macro_daily`` indicators.

``run_*`` functions take a session and the table folder; ``*_SQL`` constants state the same
results in DuckDB SQL for the test suite.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureforge.functions.columns import attach_one_row, finite_or_null, safe_div
from featureforge.operators import cleaning as C
from featureforge.operators import encoding as E
from featureforge.operators import imputation as I
from featureforge.operators import profiling as PR
from featureforge.operators.ranking import row_positions
from featureforge.operators.windows import rolling_stats
from featureforge.session import run_path
from featureforge.sources.tables import HOUSING_NUMERIC, MACRO_INDICATORS, read_table

SIZE_COLS = ["full_sq", "life_sq", "kitch_sq", "num_room"]
FEATURES = [c for c in HOUSING_NUMERIC if c != "price_doc"]
MISSINGNESS_COLS = ["life_sq", "kitch_sq", "max_floor", "material", "build_year", "num_room", "state"]
ROUND_PRICES = [1000000.0, 2000000.0, 3000000.0]


def _dwellings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dwellings")


def _c(name: str):
    return F.col(name)


# Ordered plausibility rules: each rule sees the results of the earlier ones.
CLEAN_RULES = [
    C.NullRule("life_sq > full_sq", lambda: _c("life_sq") > _c("full_sq"), ("life_sq",)),
    C.NullRule("life_sq < 5", lambda: _c("life_sq") < 5, ("life_sq",)),
    C.NullRule("full_sq < 5", lambda: _c("full_sq") < 5, ("full_sq",)),
    C.NullRule("kitch_sq >= life_sq", lambda: _c("kitch_sq") >= _c("life_sq"), ("kitch_sq",)),
    C.NullRule("kitch_sq in (0, 1)", lambda: _c("kitch_sq").isin(0.0, 1.0), ("kitch_sq",)),
    C.NullRule("full_sq > 210 and life_sq / full_sq < 0.3",
               lambda: (_c("full_sq") > 210) & (_c("life_sq") / _c("full_sq") < 0.3), ("full_sq",)),
    C.NullRule("life_sq > 300", lambda: _c("life_sq") > 300, ("life_sq", "full_sq")),
    C.NullRule("build_year < 1500 or > 10000", lambda: (_c("build_year") < 1500) | (_c("build_year") > 10000),
               ("build_year",)),
    C.NullRule("num_room = 0", lambda: _c("num_room") == 0, ("num_room",)),
    C.NullRule("floor = 0 and max_floor = 0", lambda: (_c("floor") == 0) & (_c("max_floor") == 0),
               ("floor", "max_floor")),
    C.NullRule("floor = 0", lambda: _c("floor") == 0, ("floor",)),
    C.NullRule("max_floor = 0", lambda: _c("max_floor") == 0, ("max_floor",)),
    C.NullRule("floor > max_floor", lambda: _c("floor") > _c("max_floor"), ("max_floor",)),
    C.NullRule("state = 33", lambda: _c("state") == 33, ("state",)),
]


def clean_dwellings(raw: DataFrame) -> DataFrame:
    """NaN/infinite values to NULL, then the ordered rules; keeps per-rule change flags."""
    finite = raw.withColumns({c: finite_or_null(c) for c in HOUSING_NUMERIC})
    return C.apply_null_rules(finite, CLEAN_RULES)


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _dwellings(spark, data_dir)
    return clean_dwellings(raw).select(*raw.columns)


def write_housing_clean(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the clean table and the per-rule change counts under ``out_dir``."""
    raw = _dwellings(spark, data_dir)
    flagged = clean_dwellings(raw)
    flagged.select(*raw.columns).write.mode("overwrite").parquet(f"{out_dir}/dwellings_clean")
    C.rule_change_counts(flagged, CLEAN_RULES).write.mode("overwrite").parquet(f"{out_dir}/rule_counts")
    return (spark.read.parquet(f"{out_dir}/dwellings_clean"), spark.read.parquet(f"{out_dir}/rule_counts"))


def run_housing_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean housing sales by ordered null rules, write the table and rule counts, return the table."""
    table, _ = write_housing_clean(spark, data_dir, run_path(spark, "housing_clean"))
    return table


def _clean_sql() -> str:
    steps = ["SELECT id, sale_date, " + ", ".join(
        f"CASE WHEN isfinite({c}) THEN {c} END AS {c}" for c in HOUSING_NUMERIC) + ", product_type, sub_area FROM dwellings"]
    sql_rules = [
        ("life_sq > full_sq", ["life_sq"]), ("life_sq < 5", ["life_sq"]), ("full_sq < 5", ["full_sq"]),
        ("kitch_sq >= life_sq", ["kitch_sq"]), ("kitch_sq IN (0, 1)", ["kitch_sq"]),
        ("full_sq > 210 AND life_sq / full_sq < 0.3", ["full_sq"]), ("life_sq > 300", ["life_sq", "full_sq"]),
        ("build_year < 1500 OR build_year > 10000", ["build_year"]), ("num_room = 0", ["num_room"]),
        ("floor = 0 AND max_floor = 0", ["floor", "max_floor"]), ("floor = 0", ["floor"]),
        ("max_floor = 0", ["max_floor"]), ("floor > max_floor", ["max_floor"]), ("state = 33", ["state"]),
    ]
    cols = ["id", "sale_date", *HOUSING_NUMERIC, "product_type", "sub_area"]
    ctes = [f"s0 AS ({steps[0]})"]
    for i, (cond, targets) in enumerate(sql_rules, start=1):
        sel = ", ".join(f"CASE WHEN ({cond}) THEN NULL ELSE {c} END AS {c}" if c in targets else c for c in cols)
        ctes.append(f"s{i} AS (SELECT {sel} FROM s{i - 1})")
    last = len(sql_rules)
    order = ["id", "sale_date", "full_sq", "life_sq", "kitch_sq", "floor", "max_floor", "material", "build_year",
             "num_room", "state", "product_type", "sub_area", "price_doc"]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT {', '.join(order)} FROM s{last}"


HOUSING_CLEAN_SQL = _clean_sql()


def run_housing_part_whole_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair part > whole areas for (life, full) and then (kitchen, repaired life)."""
    d = _dwellings(spark, data_dir).select("id", "full_sq", "life_sq", "kitch_sq").withColumn("repaired", F.lit(0))
    d = C.repair_part_whole(d, "life_sq", "full_sq", count_col="repaired")
    d = C.repair_part_whole(d, "kitch_sq", "life_sq", count_col="repaired")
    return d.select("id", "full_sq", "life_sq", "kitch_sq", F.col("repaired").cast("int"))


HOUSING_PART_WHOLE_REPAIR_SQL = """
WITH a AS (SELECT id, kitch_sq,
                  CASE WHEN life_sq > full_sq AND full_sq < 10 THEN life_sq * 1.2 ELSE full_sq END AS full_sq,
                  CASE WHEN life_sq > full_sq AND NOT (full_sq < 10) THEN full_sq * 0.8 ELSE life_sq END AS life_sq,
                  CASE WHEN life_sq > full_sq THEN 1 ELSE 0 END AS r1 FROM dwellings),
b AS (SELECT id, full_sq,
             CASE WHEN kitch_sq > life_sq AND life_sq < 10 THEN kitch_sq * 1.2 ELSE life_sq END AS life_sq,
             CASE WHEN kitch_sq > life_sq AND NOT (life_sq < 10) THEN life_sq * 0.8 ELSE kitch_sq END AS kitch_sq,
             (r1 + CASE WHEN kitch_sq > life_sq THEN 1 ELSE 0 END)::INTEGER AS repaired FROM a)
SELECT id, full_sq, life_sq, kitch_sq, repaired FROM b
"""


def calendar_parts(df: DataFrame, date_col: str) -> DataFrame:
    """Year, month, day, ISO week, weekday (Monday = 0), quarter label and month/week keys."""
    d = F.col(date_col)
    return df.withColumns({
        "year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d), "week": F.weekofyear(d),
        "weekday": F.weekday(d),
        "quarter": F.concat(F.year(d).cast("string"), F.lit("Q"), F.quarter(d).cast("string")),
        "year_month": F.year(d) * 100 + F.month(d), "year_week": F.year(d) * 100 + F.weekofyear(d),
    })


def run_housing_calendar_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts of each sale and counts of sales sharing its month and its ISO week.

    The count tables have one row per month or week, so they are broadcast back.
    """
    d = calendar_parts(_dwellings(spark, data_dir).select("id", "sale_date"), "sale_date")
    m = d.groupBy("year_month").agg(F.count(F.lit(1)).alias("month_count"))
    w = d.groupBy("year_week").agg(F.count(F.lit(1)).alias("week_count"))
    out = d.join(F.broadcast(m), "year_month").join(F.broadcast(w), "year_week")
    return out.select("id", "year", "month", "day", "week", "weekday", "quarter", "year_month", "year_week",
                      "month_count", "week_count")


HOUSING_CALENDAR_COUNTS_SQL = """
WITH d AS (SELECT id, year(sale_date)::INTEGER AS year, month(sale_date)::INTEGER AS month,
                  day(sale_date)::INTEGER AS day, weekofyear(sale_date)::INTEGER AS week,
                  (isodow(sale_date) - 1)::INTEGER AS weekday,
                  year(sale_date)::VARCHAR || 'Q' || quarter(sale_date)::VARCHAR AS quarter,
                  (year(sale_date) * 100 + month(sale_date))::INTEGER AS year_month,
                  (year(sale_date) * 100 + weekofyear(sale_date))::INTEGER AS year_week
           FROM dwellings)
SELECT *, count(*) OVER (PARTITION BY year_month) AS month_count,
       count(*) OVER (PARTITION BY year_week) AS week_count FROM d
"""


def run_housing_macro_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale with the day's macro indicators (exact date; no carrying forward).

    The indicator table has one row per calendar day, so its size is bounded and it is broadcast.
    """
    d = _dwellings(spark, data_dir).select("id", "sale_date")
    m = read_table(spark, data_dir, "macro_daily").dropDuplicates(["day"])
    out = d.join(F.broadcast(m), d["sale_date"] == m["day"], "left")
    return out.select("id", "sale_date", *MACRO_INDICATORS)


HOUSING_MACRO_BY_DAY_SQL = """
SELECT d.id, d.sale_date, m.usdrub, m.eurrub, m.oil_urals, m.mortgage_rate, m.deposits_rate, m.cpi, m.gdp_quart
FROM dwellings d LEFT JOIN macro_daily m ON m.day = d.sale_date
"""


def quarter_label(c) -> F.Column:
    return F.concat(F.year(c).cast("string"), F.lit("Q"), F.quarter(c).cast("string"))


def quarterly_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    m = read_table(spark, data_dir, "macro_daily").dropDuplicates(["day"])
    return m.groupBy(quarter_label(F.col("day")).alias("quarter")).agg(
        *[F.avg(c).alias(f"{c}_q") for c in MACRO_INDICATORS])


def run_housing_macro_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale with quarterly means of the daily indicators of its calendar quarter."""
    d = _dwellings(spark, data_dir).select("id", quarter_label(F.col("sale_date")).alias("quarter"))
    out = d.join(F.broadcast(quarterly_macro(spark, data_dir)), "quarter", "left")
    return out.select("id", "quarter", *[f"{c}_q" for c in MACRO_INDICATORS])


HOUSING_MACRO_BY_QUARTER_SQL = """
WITH q AS (SELECT year(day)::VARCHAR || 'Q' || quarter(day)::VARCHAR AS quarter,
                  avg(usdrub) AS usdrub_q, avg(eurrub) AS eurrub_q, avg(oil_urals) AS oil_urals_q,
                  avg(mortgage_rate) AS mortgage_rate_q, avg(deposits_rate) AS deposits_rate_q, avg(cpi) AS cpi_q,
                  avg(gdp_quart) AS gdp_quart_q
           FROM macro_daily GROUP BY 1)
SELECT d.id, year(d.sale_date)::VARCHAR || 'Q' || quarter(d.sale_date)::VARCHAR AS quarter,
       usdrub_q, eurrub_q, oil_urals_q, mortgage_rate_q, deposits_rate_q, cpi_q, gdp_quart_q
FROM dwellings d LEFT JOIN q ON q.quarter = year(d.sale_date)::VARCHAR || 'Q' || quarter(d.sale_date)::VARCHAR
"""


def run_district_month_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per square metre by district and month, falling back to the month-wide value."""
    d = _dwellings(spark, data_dir).select("id", "sub_area", "sale_date", "price_doc", "full_sq")
    d = d.withColumn("ym", F.date_format("sale_date", "yyyy-MM"))
    rated = d.filter(F.col("price_doc").isNotNull() & (F.col("full_sq") > 0)).withColumn(
        "r", F.col("price_doc") / F.col("full_sq"))
    am = rated.groupBy("sub_area", "ym").agg(F.avg("r").alias("area_month_rate"))
    mm = rated.groupBy("ym").agg(F.avg("r").alias("month_rate"))
    out = d.join(am, ["sub_area", "ym"], "left").join(F.broadcast(mm), "ym", "left")
    return out.select("id", "sub_area", "area_month_rate", "month_rate",
                      F.coalesce("area_month_rate", "month_rate").alias("rate"),
                      F.when(F.col("area_month_rate").isNotNull(), "area")
                      .when(F.col("month_rate").isNotNull(), "month").otherwise("none").alias("source"))


DISTRICT_MONTH_PRICE_SQL = """
WITH d AS (SELECT *, strftime(sale_date, '%Y-%m') AS ym FROM dwellings),
r AS (SELECT *, price_doc / full_sq AS r FROM d WHERE price_doc IS NOT NULL AND full_sq > 0),
am AS (SELECT sub_area, ym, avg(r) AS area_month_rate FROM r GROUP BY 1, 2),
mm AS (SELECT ym, avg(r) AS month_rate FROM r GROUP BY 1)
SELECT d.id, d.sub_area, area_month_rate, month_rate, coalesce(area_month_rate, month_rate) AS rate,
       CASE WHEN area_month_rate IS NOT NULL THEN 'area' WHEN month_rate IS NOT NULL THEN 'month' ELSE 'none' END
           AS source
FROM d LEFT JOIN am USING (sub_area, ym) LEFT JOIN mm USING (ym)
"""


def run_build_year_consensus_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing/unusable build years from the (district, floors) consensus or the nearest floors."""
    d = _dwellings(spark, data_dir).select("id", "sub_area", "max_floor", "build_year")
    return I.impute_group_consensus(d, "build_year", ["sub_area"], "max_floor", 1500, 2020, tol=3.0)


BUILD_YEAR_CONSENSUS_IMPUTE_SQL = """
WITH v AS (SELECT DISTINCT sub_area, max_floor, build_year FROM dwellings
           WHERE build_year BETWEEN 1500 AND 2020 AND max_floor IS NOT NULL),
m AS (SELECT sub_area, max_floor, avg(build_year) AS mean FROM v GROUP BY 1, 2),
c AS (SELECT m.sub_area, m.max_floor, round_even(m.mean, 0) AS cand FROM m
      WHERE EXISTS (SELECT 1 FROM v WHERE v.sub_area = m.sub_area AND v.max_floor = m.max_floor
                    AND abs(v.build_year - m.mean) <= 3)),
need AS (SELECT DISTINCT sub_area, max_floor FROM dwellings
         WHERE (build_year IS NULL OR NOT build_year BETWEEN 1500 AND 2020) AND max_floor IS NOT NULL),
near AS (SELECT n.sub_area, n.max_floor,
                arg_min(c.cand, abs(c.max_floor - n.max_floor) * 1e6 + c.max_floor) AS near_value
         FROM need n JOIN c ON c.sub_area = n.sub_area GROUP BY 1, 2)
SELECT d.id,
       (CASE WHEN d.build_year BETWEEN 1500 AND 2020 THEN d.build_year
             WHEN d.max_floor IS NULL THEN NULL
             WHEN own.cand IS NOT NULL THEN own.cand ELSE near.near_value END)::DOUBLE AS build_year,
       CASE WHEN d.build_year BETWEEN 1500 AND 2020 THEN 'kept' WHEN d.max_floor IS NULL THEN 'none'
            WHEN own.cand IS NOT NULL THEN 'group' WHEN near.near_value IS NOT NULL THEN 'nearest' ELSE 'none' END
           AS method
FROM dwellings d LEFT JOIN c own ON own.sub_area = d.sub_area AND own.max_floor = d.max_floor
LEFT JOIN near ON near.sub_area = d.sub_area AND near.max_floor = d.max_floor
"""


def run_life_area_ratio_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing living area from the (district, floors) living-to-total ratio or the nearest floors."""
    d = _dwellings(spark, data_dir).select("id", "sub_area", "max_floor", "life_sq", "full_sq")
    return I.impute_group_ratio(d, "life_sq", "full_sq", ["sub_area"], "max_floor", 0.1)


LIFE_AREA_RATIO_IMPUTE_SQL = """
WITH c AS (SELECT sub_area, max_floor, avg(life_sq / full_sq) AS ratio FROM dwellings
           WHERE life_sq IS NOT NULL AND full_sq IS NOT NULL AND full_sq > 0 AND life_sq / full_sq < 1
                 AND max_floor IS NOT NULL
           GROUP BY 1, 2 HAVING avg(life_sq / full_sq) > 0.1),
need AS (SELECT DISTINCT sub_area, max_floor FROM dwellings
         WHERE life_sq IS NULL AND full_sq IS NOT NULL AND max_floor IS NOT NULL),
near AS (SELECT n.sub_area, n.max_floor,
                arg_min(c.ratio, abs(c.max_floor - n.max_floor) * 1e6 + c.max_floor) AS near_value
         FROM need n JOIN c ON c.sub_area = n.sub_area GROUP BY 1, 2),
x AS (SELECT d.id, d.life_sq, d.full_sq,
             CASE WHEN d.life_sq IS NULL AND d.full_sq IS NOT NULL THEN coalesce(own.ratio, near.near_value) END
                 AS ratio_used
      FROM dwellings d LEFT JOIN c own ON own.sub_area = d.sub_area AND own.max_floor = d.max_floor
      LEFT JOIN near ON near.sub_area = d.sub_area AND near.max_floor = d.max_floor)
SELECT id, CASE WHEN life_sq IS NULL AND full_sq IS NOT NULL THEN full_sq * ratio_used ELSE life_sq END AS life_sq,
       ratio_used
FROM x
"""


ALL_HOUSING_COLUMNS = ["id", "sale_date", "full_sq", "life_sq", "kitch_sq", "floor", "max_floor", "material",
                       "build_year", "num_room", "state", "product_type", "sub_area", "price_doc"]


def run_housing_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count (NULL or NaN) and fraction of rows for each housing column."""
    return PR.missing_profile(_dwellings(spark, data_dir), ALL_HOUSING_COLUMNS)


HOUSING_MISSING_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c in HOUSING_NUMERIC else "")
    + f") AS missing, (count(*) FILTER (WHERE {c} IS NULL" + (f" OR isnan({c})" if c in HOUSING_NUMERIC else "")
    + ")) / count(*)::DOUBLE AS fraction FROM dwellings" for c in ALL_HOUSING_COLUMNS)


def run_price_by_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price count, mean, exact median and sample std where each column is missing vs present."""
    d = _dwellings(spark, data_dir).filter(F.col("price_doc").isNotNull())
    flags = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.when(F.col(c).isNull() | F.isnan(c), "missing").otherwise("present").alias("status"))
                      for c in MISSINGNESS_COLS])
    long = d.select("price_doc", F.explode(flags).alias("f")).select("f.column_name", "f.status", "price_doc")
    stats = long.groupBy("column_name", "status").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("price_doc").alias("mean_price"),
        F.stddev_samp("price_doc").alias("std_price"))
    med = PR.exact_quantiles(long, ["column_name", "status"], "price_doc", [0.5]).select(
        "column_name", "status", F.col("quantile").alias("median_price"))
    return stats.join(med, ["column_name", "status"]).select(
        "column_name", "status", "rows", "mean_price", "median_price", "std_price")


PRICE_BY_MISSINGNESS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CASE WHEN {c} IS NULL OR isnan({c}) THEN 'missing' ELSE 'present' END AS status, "
    f"count(*) AS rows, avg(price_doc) AS mean_price, median(price_doc) AS median_price, "
    f"stddev_samp(price_doc) AS std_price FROM dwellings WHERE price_doc IS NOT NULL GROUP BY 2"
    for c in MISSINGNESS_COLS)


def size_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaling statistics of the size columns fitted on labelled rows (one row)."""
    d = _dwellings(spark, data_dir)
    return E.fit_scaling(d.filter(F.col("price_doc").isNotNull()), SIZE_COLS, ddof=0)


def run_housing_scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores and min-max scaling of size columns, fitted on labelled rows, applied to all."""
    d = _dwellings(spark, data_dir).select("id", *SIZE_COLS)
    return E.scale(d, size_scaling(spark, data_dir), SIZE_COLS, ["id"])


HOUSING_SCALE_FEATURES_SQL = """
WITH s AS (SELECT """ + ", ".join(
    f"avg({c}) AS {c}_mean, stddev_pop({c}) AS {c}_std, min({c}) AS {c}_min, max({c}) AS {c}_max" for c in SIZE_COLS
) + """ FROM dwellings WHERE price_doc IS NOT NULL)
SELECT id, """ + ", ".join(f"({c} - {c}_mean) / NULLIF({c}_std, 0) AS z_{c}" for c in SIZE_COLS) + ", " + ", ".join(
    f"({c} - {c}_min) / NULLIF({c}_max - {c}_min, 0) AS mm_{c}" for c in SIZE_COLS) + """
FROM dwellings, s
"""


def run_housing_derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratios, smoothed ratios, differences and products of min-max-scaled sizes (NULL, never infinity)."""
    d = _dwellings(spark, data_dir)
    j = attach_one_row(d, size_scaling(spark, data_dir))
    return j.select(
        "id",
        safe_div("life_sq", "full_sq").alias("life_ratio"),
        safe_div("kitch_sq", "full_sq").alias("kitch_ratio"),
        safe_div("floor", "max_floor").alias("floor_ratio"),
        safe_div("life_sq", "num_room").alias("room_size"),
        (F.col("full_sq") - F.col("life_sq")).alias("extra_sq"),
        (F.col("max_floor") - F.col("floor")).alias("floors_above"),
        (F.year("sale_date") - F.col("build_year")).cast("double").alias("age"),
        safe_div("full_sq", F.col("num_room") + 1).alias("rooms_smoothed"),
        (E.minmax("full_sq") * E.minmax("life_sq")).alias("full_x_life"),
        (E.minmax("full_sq") * E.minmax("kitch_sq")).alias("full_x_kitch"),
    )


HOUSING_DERIVED_FEATURES_SQL = """
WITH s AS (SELECT min(full_sq) AS f0, max(full_sq) AS f1, min(life_sq) AS l0, max(life_sq) AS l1,
                  min(kitch_sq) AS k0, max(kitch_sq) AS k1 FROM dwellings WHERE price_doc IS NOT NULL)
SELECT id, life_sq / NULLIF(full_sq, 0) AS life_ratio, kitch_sq / NULLIF(full_sq, 0) AS kitch_ratio,
       floor / NULLIF(max_floor, 0) AS floor_ratio, life_sq / NULLIF(num_room, 0) AS room_size,
       full_sq - life_sq AS extra_sq, max_floor - floor AS floors_above,
       (year(sale_date) - build_year)::DOUBLE AS age, full_sq / NULLIF(num_room + 1, 0) AS rooms_smoothed,
       ((full_sq - f0) / NULLIF(f1 - f0, 0)) * ((life_sq - l0) / NULLIF(l1 - l0, 0)) AS full_x_life,
       ((full_sq - f0) / NULLIF(f1 - f0, 0)) * ((kitch_sq - k0) / NULLIF(k1 - k0, 0)) AS full_x_kitch
FROM dwellings, s
"""


def run_district_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample std of log price per district with fallbacks for unseen districts."""
    d = _dwellings(spark, data_dir).select("id", "sub_area", "price_doc")
    lab = d.filter(F.col("price_doc").isNotNull()).withColumn("y", F.log1p("price_doc"))
    lv = lab.groupBy("sub_area").agg(F.avg("y").alias("m"), F.stddev_samp("y").alias("s"))
    fb = lv.agg(F.avg("m").alias("fm"), F.avg("s").alias("fs"))
    out = attach_one_row(d.join(lv, "sub_area", "left"), fb)
    return out.select("id", "sub_area", F.coalesce("m", "fm").alias("area_mean"),
                      F.coalesce("s", "fs").alias("area_std"))


DISTRICT_TARGET_ENCODING_SQL = """
WITH lv AS (SELECT sub_area, avg(ln(1 + price_doc)) AS m, stddev_samp(ln(1 + price_doc)) AS s
            FROM dwellings WHERE price_doc IS NOT NULL GROUP BY 1),
fb AS (SELECT avg(m) AS fm, avg(s) AS fs FROM lv)
SELECT d.id, d.sub_area, coalesce(lv.m, fb.fm) AS area_mean, coalesce(lv.s, fb.fs) AS area_std
FROM dwellings d LEFT JOIN lv USING (sub_area), fb
"""


def run_drop_price_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled sales without the maximum price and without round-figure sentinel prices."""
    d = _dwellings(spark, data_dir).select("id", "price_doc", "full_sq").filter(F.col("price_doc").isNotNull())
    d = C.drop_extremes(d, "price_doc")
    return d.filter(~F.col("price_doc").isin(*ROUND_PRICES))


DROP_PRICE_EXTREMES_SQL = """
SELECT id, price_doc, full_sq FROM dwellings
WHERE price_doc IS NOT NULL AND price_doc <> (SELECT max(price_doc) FROM dwellings)
  AND price_doc NOT IN (1000000, 2000000, 3000000)
"""


def run_housing_time_split(spark: SparkSession, data_dir: str, train_share: float = 0.8) -> DataFrame:
    """Labelled sales in (sale_date, id) order: the first floor(0.8 n) train, the rest validate."""
    lab = _dwellings(spark, data_dir).filter(F.col("price_doc").isNotNull()).select("id", "sale_date")
    pos, n = row_positions(lab, ["sale_date", "id"])
    cut = math.floor(train_share * n)
    return pos.select("id", "position", F.when(F.col("position") <= cut, "train").otherwise("valid").alias("split"))


HOUSING_TIME_SPLIT_SQL = """
WITH p AS (SELECT id, row_number() OVER (ORDER BY sale_date, id) AS position,
                  count(*) OVER () AS n FROM dwellings WHERE price_doc IS NOT NULL)
SELECT id, position, CASE WHEN position <= floor(0.8 * n) THEN 'train' ELSE 'valid' END AS split FROM p
"""


def run_house_price_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS of ln(1 + price) on ln(full_sq): estimates, standard errors, t values, R² and rows.

    All quantities come from one aggregate of sums of squares, so the fit is exact and scans once.
    If all areas are equal the estimates are NULL.
    """
    d = _dwellings(spark, data_dir).filter((F.col("price_doc") > 0) & (F.col("full_sq") > 0))
    d = d.select(F.log1p("price_doc").alias("y"), F.log("full_sq").alias("x"))
    s = d.agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("mx"), F.regr_sxx("y", "x").alias("sxx"),
              F.regr_syy("y", "x").alias("syy"), F.regr_sxy("y", "x").alias("sxy"),
              F.avg("y").alias("my"))
    s = s.withColumn("b", F.try_divide("sxy", "sxx")).withColumn("a", F.col("my") - F.col("b") * F.col("mx"))
    sse = F.col("syy") - F.col("b") * F.col("sxy")
    s = s.withColumn("sigma2", F.try_divide(sse, F.col("n") - 2)).withColumn("r2", F.lit(1.0) - F.try_divide(sse, F.col("syy")))
    se_b = F.sqrt(F.try_divide("sigma2", "sxx"))
    se_a = F.sqrt(F.col("sigma2") * (F.try_divide(F.lit(1.0), F.col("n")) + F.try_divide(F.col("mx") * F.col("mx"), F.col("sxx"))))
    rows = F.array(
        F.struct(F.lit("intercept").alias("term"), F.col("a").alias("estimate"), se_a.alias("std_error")),
        F.struct(F.lit("ln_full_sq").alias("term"), F.col("b").alias("estimate"), se_b.alias("std_error")))
    return s.select(F.explode(rows).alias("t"), "r2", "n").select(
        "t.term", "t.estimate", "t.std_error", F.try_divide("t.estimate", "t.std_error").alias("t_value"),
        "r2", F.col("n").cast("long").alias("rows"))


HOUSING_OLS_CTE = """
WITH d AS (SELECT ln(1 + price_doc) AS y, ln(full_sq) AS x FROM dwellings WHERE price_doc > 0 AND full_sq > 0),
s AS (SELECT count(*) AS n, avg(x) AS mx, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy,
             regr_slope(y, x) AS b, regr_intercept(y, x) AS a FROM d),
f AS (SELECT *, (syy - sxy * sxy / sxx) / (n - 2) AS sigma2, 1 - (syy - sxy * sxy / sxx) / syy AS r2 FROM s)
"""

HOUSE_PRICE_OLS_SQL = HOUSING_OLS_CTE + """
SELECT 'intercept' AS term, a AS estimate, sqrt(sigma2 * (1.0 / n + mx * mx / sxx)) AS std_error,
       a / sqrt(sigma2 * (1.0 / n + mx * mx / sxx)) AS t_value, r2, n AS rows FROM f
UNION ALL
SELECT 'ln_full_sq', b, sqrt(sigma2 / sxx), b / sqrt(sigma2 / sxx), r2, n FROM f
"""


def run_housing_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, extremes and exact quartiles of numeric columns; distinct/top of text columns."""
    d = _dwellings(spark, data_dir)
    long = PR.melt(d, ["id"], HOUSING_NUMERIC)
    stats = long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    q = PR.wide_quantiles(PR.exact_quantiles(long, ["column_name"], "value", [0.25, 0.5, 0.75]), ["column_name"],
                          {0.25: "p25", 0.5: "p50", 0.75: "p75"})
    num = stats.join(q, "column_name", "left").select(
        "column_name", F.col("count").cast("long"), "mean", "std", "min", "p25", "p50", "p75", "max",
        F.lit(None).cast("long").alias("distinct"), F.lit(None).cast("string").alias("top"),
        F.lit(None).cast("long").alias("top_count"))
    texts = d.select(F.explode(F.array(
        F.struct(F.lit("product_type").alias("column_name"), F.col("product_type").alias("v")),
        F.struct(F.lit("sub_area").alias("column_name"), F.col("sub_area").alias("v")))).alias("t")).select("t.*")
    vc = texts.filter(F.col("v").isNotNull()).groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("c"))
    tx = vc.groupBy("column_name").agg(
        F.sum("c").alias("count"), F.count(F.lit(1)).alias("distinct"),
        F.min_by("v", F.struct((-F.col("c")).alias("nc"), F.col("v").alias("vv"))).alias("top"),
        F.max("c").alias("top_count"))
    txt = tx.select("column_name", F.col("count").cast("long"), *[F.lit(None).cast("double").alias(c) for c in
                                                                  ["mean", "std", "min", "p25", "p50", "p75", "max"]],
                    F.col("distinct").cast("long"), "top", F.col("top_count").cast("long"))
    return num.unionByName(txt)


HOUSING_DESCRIBE_SQL = " UNION ALL ".join(
    [f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
     f"min({c}) AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, "
     f"quantile_cont({c}, 0.75) AS p75, max({c}) AS max, NULL::BIGINT AS distinct, NULL::VARCHAR AS top, "
     f"NULL::BIGINT AS top_count FROM dwellings" for c in HOUSING_NUMERIC]
    + [f"SELECT '{c}', (SELECT count({c}) FROM dwellings), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, "
       f"NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, (SELECT count(DISTINCT {c}) FROM dwellings), "
       f"(SELECT {c} FROM dwellings WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1), "
       f"(SELECT count(*) FROM dwellings WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC LIMIT 1)"
       for c in ["product_type", "sub_area"]])


def _log_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _dwellings(spark, data_dir).filter(F.col("price_doc") > 0)
    return d.select("product_type", F.log("price_doc").alias("x"))


def run_price_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Counts of log price in equal-width bins over the overall range, per product type."""
    x = _log_prices(spark, data_dir)
    rng = x.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    j = attach_one_row(x, rng).withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    b = F.when(F.col("w") > 0, F.least(F.lit(bins), F.floor((F.col("x") - F.col("lo")) / F.col("w")).cast("int") + 1)) \
        .otherwise(F.lit(1))
    j = j.withColumn("bin", b.cast("int"))
    out = j.groupBy("product_type", "bin", "lo", "w").agg(F.count(F.lit(1)).alias("rows"))
    return out.select("product_type", "bin", (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
                      (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"), "rows")


PRICE_HISTOGRAM_SQL = """
WITH x AS (SELECT product_type, ln(price_doc) AS x FROM dwellings WHERE price_doc > 0),
r AS (SELECT min(x) AS lo, (max(x) - min(x)) / 30 AS w FROM x),
b AS (SELECT product_type, CASE WHEN w > 0 THEN least(30, floor((x - lo) / w)::INTEGER + 1) ELSE 1 END AS bin, lo, w
      FROM x, r)
SELECT product_type, bin::INTEGER AS bin, lo + (bin - 1) * w AS lower, lo + bin * w AS upper, count(*) AS rows
FROM b GROUP BY product_type, bin, lo, w
"""


def run_price_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers (1.5 IQR, clipped to data) and outlier counts of price per product type."""
    d = _dwellings(spark, data_dir).filter(F.col("price_doc").isNotNull()).select("product_type", "price_doc")
    q = PR.wide_quantiles(PR.exact_quantiles(d, ["product_type"], "price_doc", [0.25, 0.5, 0.75]), ["product_type"],
                          {0.25: "q1", 0.5: "median", 0.75: "q3"})
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    j = d.join(F.broadcast(q), "product_type")
    lo_f = F.col("q1") - 1.5 * F.col("iqr")
    hi_f = F.col("q3") + 1.5 * F.col("iqr")
    wh = j.groupBy("product_type", "q1", "median", "q3").agg(
        F.min(F.when(F.col("price_doc") >= lo_f, F.col("price_doc"))).alias("low_whisker"),
        F.max(F.when(F.col("price_doc") <= hi_f, F.col("price_doc"))).alias("high_whisker"))
    j2 = d.join(F.broadcast(wh), "product_type")
    out = j2.groupBy("product_type", "q1", "median", "q3", "low_whisker", "high_whisker").agg(
        F.count_if((F.col("price_doc") < F.col("low_whisker")) | (F.col("price_doc") > F.col("high_whisker")))
        .alias("outliers"))
    return out.select("product_type", "q1", "median", "q3", "low_whisker", "high_whisker",
                      F.col("outliers").cast("long"))


PRICE_BOX_SUMMARY_SQL = """
WITH d AS (SELECT product_type, price_doc FROM dwellings WHERE price_doc IS NOT NULL),
q AS (SELECT product_type, quantile_cont(price_doc, 0.25) AS q1, quantile_cont(price_doc, 0.5) AS median,
             quantile_cont(price_doc, 0.75) AS q3 FROM d GROUP BY 1),
w AS (SELECT q.product_type, q1, median, q3,
             min(price_doc) FILTER (WHERE price_doc >= q1 - 1.5 * (q3 - q1)) AS low_whisker,
             max(price_doc) FILTER (WHERE price_doc <= q3 + 1.5 * (q3 - q1)) AS high_whisker
      FROM d JOIN q USING (product_type) GROUP BY 1, 2, 3, 4)
SELECT w.product_type, q1, median, q3, low_whisker, high_whisker,
       count(*) FILTER (WHERE price_doc < low_whisker OR price_doc > high_whisker) AS outliers
FROM d JOIN w USING (product_type) GROUP BY 1, 2, 3, 4, 5, 6
"""


def run_price_density_curve(spark: SparkSession, data_dir: str, points: int = 50) -> DataFrame:
    """Gaussian kernel density of log price on a fixed 50-point grid, per product type (point 0..49).

    A type whose prices are all equal has no bandwidth, so its densities are NULL.
    """
    x = _log_prices(spark, data_dir)
    rng = x.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    bw = x.groupBy("product_type").agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("x").alias("sd")) \
        .filter(F.col("n") >= 2).withColumn("h", F.nullif(1.06 * F.col("sd") * F.pow(F.col("n"), -0.2), F.lit(0.0)))
    j = attach_one_row(x.join(F.broadcast(bw.select("product_type", "h")), "product_type"), rng)
    grid = F.sequence(F.lit(0), F.lit(points - 1))
    j = j.select("product_type", "x", "h", "lo", "hi", F.explode(grid).alias("point"))
    j = j.withColumn("g", F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / (points - 1))
    k = F.exp(-F.pow((F.col("g") - F.col("x")) / F.col("h"), 2) / 2) / (F.col("h") * math.sqrt(2 * math.pi))
    return j.groupBy("product_type", "point", "g").agg(F.avg(k).alias("density")).select(
        "product_type", F.col("point").cast("int"), F.col("g").alias("x"), "density")


PRICE_DENSITY_CURVE_SQL = """
WITH x AS (SELECT product_type, ln(price_doc) AS x FROM dwellings WHERE price_doc > 0),
r AS (SELECT min(x) AS lo, max(x) AS hi FROM x),
b AS (SELECT product_type, 1.06 * stddev_samp(x) * pow(count(*), -0.2) AS h FROM x GROUP BY 1 HAVING count(*) >= 2),
g AS (SELECT unnest(range(0, 50)) AS point),
p AS (SELECT point, lo + point * (hi - lo) / 49 AS gx FROM g, r)
SELECT x.product_type, point::INTEGER AS point, gx AS x,
       avg(exp(-pow((gx - x.x) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
FROM x JOIN b USING (product_type), p GROUP BY x.product_type, point, gx
"""

QQ_PROBS = [round(i / 100, 2) for i in range(1, 100)]


def run_price_qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample quantiles of log price at 0.01..0.99 against standard normal quantiles."""
    x = _log_prices(spark, data_dir).withColumn("_all", F.lit(1))
    q = PR.exact_quantiles(x, ["_all"], "x", QQ_PROBS)
    normal = spark.createDataFrame([(p, NormalDist().inv_cdf(p)) for p in QQ_PROBS], "prob double, normal_q double")
    return q.join(F.broadcast(normal), "prob").select("prob", F.col("quantile").alias("sample_q"), "normal_q")


PRICE_QQ_POINTS_SQL = "WITH x AS (SELECT ln(price_doc) AS x FROM dwellings WHERE price_doc > 0) " + " UNION ALL ".join(
    f"SELECT {p}::DOUBLE AS prob, (SELECT quantile_cont(x, {p}) FROM x) AS sample_q, "
    f"{NormalDist().inv_cdf(p)!r}::DOUBLE AS normal_q" for p in QQ_PROBS)


def run_housing_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson matrix of numeric housing columns with mean |r| per column."""
    return PR.correlation_matrix(_dwellings(spark, data_dir), HOUSING_NUMERIC)


def _pairs_sql(cols: list[str]) -> str:
    parts = []
    for a in cols:
        for b in cols:
            if a != b:
                parts.append(
                    f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND "
                    f"{b} IS NOT NULL) >= 2 AND NOT isnan(corr({a}, {b})) THEN corr({a}, {b}) END AS r, "
                    f"count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS pairs FROM dwellings")
    return " UNION ALL ".join(parts)


HOUSING_CORRELATION_MATRIX_SQL = "WITH m AS (" + _pairs_sql(HOUSING_NUMERIC) + """)
SELECT col_a, col_b, r, pairs, avg(abs(r)) OVER (PARTITION BY col_a) AS mean_abs_a FROM m
"""


def run_price_correlation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Housing features ranked by |correlation| with price (NULL last, name on ties)."""
    return PR.target_correlation(_dwellings(spark, data_dir), FEATURES, "price_doc")


PRICE_CORRELATION_RANK_SQL = "WITH m AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, CASE WHEN count(*) FILTER (WHERE {c} IS NOT NULL AND price_doc IS NOT NULL) >= 2 "
    f"AND NOT isnan(corr({c}, price_doc)) THEN corr({c}, price_doc) END AS r FROM dwellings" for c in FEATURES
) + """)
SELECT feature, r, row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, feature)::INTEGER AS rank FROM m
"""


def run_collinear_feature_pairs(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Unordered feature pairs with threshold < |r| < 0.999999."""
    return PR.collinear_pairs(PR.pairwise_correlations(_dwellings(spark, data_dir), FEATURES), threshold)


COLLINEAR_FEATURE_PAIRS_SQL = "WITH m AS (" + _pairs_sql(FEATURES) + """)
SELECT col_a, col_b, r FROM m WHERE col_a < col_b AND abs(r) > 0.5 AND abs(r) < 0.999999
"""


def run_prune_collinear_features(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Drop, from each collinear pair, the member less correlated with price (both on a tie)."""
    d = _dwellings(spark, data_dir)
    pairs = PR.collinear_pairs(PR.pairwise_correlations(d, FEATURES), threshold)
    tr = PR.target_correlation(d, FEATURES, "price_doc").select("feature", F.abs("r").alias("ar"))
    ra = tr.select(F.col("feature").alias("col_a"), F.coalesce("ar", F.lit(-1.0)).alias("ra"))
    rb = tr.select(F.col("feature").alias("col_b"), F.coalesce("ar", F.lit(-1.0)).alias("rb"))
    j = pairs.join(ra, "col_a").join(rb, "col_b")
    drops = j.select(F.explode(F.array(
        F.when(F.col("ra") <= F.col("rb"), F.col("col_a")), F.when(F.col("rb") <= F.col("ra"), F.col("col_b"))
    )).alias("feature")).filter(F.col("feature").isNotNull()).distinct().withColumn("_d", F.lit(True))
    return tr.select("feature").join(drops, "feature", "left").select(
        "feature", F.col("_d").isNull().alias("kept"))


PRUNE_COLLINEAR_FEATURES_SQL = "WITH m AS (" + _pairs_sql(FEATURES) + """),
p AS (SELECT col_a, col_b FROM m WHERE col_a < col_b AND abs(r) > 0.5 AND abs(r) < 0.999999),
t AS (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, coalesce(abs(CASE WHEN NOT isnan(corr({c}, price_doc)) THEN corr({c}, price_doc) END), "
    f"-1.0) AS ar FROM dwellings" for c in FEATURES) + """),
d AS (SELECT p.col_a AS feature FROM p JOIN t a ON a.feature = p.col_a JOIN t b ON b.feature = p.col_b
      WHERE a.ar <= b.ar
      UNION SELECT p.col_b FROM p JOIN t a ON a.feature = p.col_a JOIN t b ON b.feature = p.col_b WHERE b.ar <= a.ar)
SELECT feature, feature NOT IN (SELECT feature FROM d) AS kept FROM t
"""


def run_daily_price_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing mean, std and slope of the daily mean price per m² over 7/30/90/180 rows.

    The series has one row per sale date (bounded by the calendar), so the window runs over the
    aggregate, never over the sales.
    """
    d = _dwellings(spark, data_dir).filter(F.col("price_doc").isNotNull() & (F.col("full_sq") > 0))
    s = d.groupBy("sale_date").agg(F.avg(F.col("price_doc") / F.col("full_sq")).alias("value"))
    return rolling_stats(s, "sale_date", "value", [7, 30, 90, 180])


def rolling_sql(series_cte: str, order: str, spans: list[int]) -> str:
    cols = []
    for n in spans:
        frame = f"OVER (ORDER BY {order} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
        full = f"count(*) {frame} = {n}"
        cols += [f"CASE WHEN {full} THEN avg(value) {frame} END AS mean_{n}",
                 f"CASE WHEN {full} THEN stddev_samp(value) {frame} END AS std_{n}",
                 f"CASE WHEN {full} THEN regr_slope(scaled, pos) {frame} END AS slope_{n}"]
    return series_cte + """,
z AS (SELECT *, row_number() OVER (ORDER BY """ + order + """)::DOUBLE AS pos,
             CASE WHEN max(value) OVER () > min(value) OVER ()
                  THEN (value - min(value) OVER ()) / (max(value) OVER () - min(value) OVER ()) END AS scaled FROM s)
SELECT * EXCLUDE (pos, scaled), """ + ", ".join(cols) + " FROM z"


DAILY_PRICE_ROLLING_SQL = rolling_sql(
    "WITH s AS (SELECT sale_date, avg(price_doc / full_sq) AS value FROM dwellings "
    "WHERE price_doc IS NOT NULL AND full_sq > 0 GROUP BY 1)", "sale_date", [7, 30, 90, 180])


def run_district_sales_with_others(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Sales and prices of the ten busiest districts, all other districts totalled as 'Others'."""
    d = _dwellings(spark, data_dir).filter(F.col("price_doc").isNotNull()).select("sub_area", "price_doc")
    counts = d.groupBy("sub_area").agg(F.count(F.lit(1)).alias("c"))
    top = counts.orderBy(F.desc("c"), "sub_area").limit(k).select("sub_area", F.lit(True).alias("_top"))
    j = d.join(F.broadcast(top), "sub_area", "left")
    grp = F.when(F.col("_top"), F.col("sub_area")).otherwise(F.lit("Others"))
    return j.groupBy(grp.alias("district")).agg(
        F.count(F.lit(1)).alias("sales"), F.avg("price_doc").alias("mean_price"), F.sum("price_doc").alias("total_price"))


DISTRICT_SALES_WITH_OTHERS_SQL = """
WITH d AS (SELECT sub_area, price_doc FROM dwellings WHERE price_doc IS NOT NULL),
t AS (SELECT sub_area FROM d GROUP BY 1 ORDER BY count(*) DESC, sub_area LIMIT 10)
SELECT CASE WHEN sub_area IN (SELECT sub_area FROM t) THEN sub_area ELSE 'Others' END AS district,
       count(*) AS sales, avg(price_doc) AS mean_price, sum(price_doc) AS total_price
FROM d GROUP BY 1
"""


def run_housing_long_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size columns melted to (dwelling, measure) rows, summarised with one column per product type."""
    d = _dwellings(spark, data_dir)
    long = PR.melt(d, ["id", "product_type"], SIZE_COLS, "measure", "value")
    return long.groupBy("measure").agg(
        F.avg(F.when(F.col("product_type") == "Investment", F.col("value"))).alias("investment"),
        F.avg(F.when(F.col("product_type") == "OwnerOccupier", F.col("value"))).alias("owner_occupier"),
        F.avg("value").alias("overall"))


HOUSING_LONG_FORM_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS measure, avg({c}) FILTER (WHERE product_type = 'Investment') AS investment, "
    f"avg({c}) FILTER (WHERE product_type = 'OwnerOccupier') AS owner_occupier, avg({c}) AS overall FROM dwellings"
    for c in SIZE_COLS)

