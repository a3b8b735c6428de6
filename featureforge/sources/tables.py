"""Declared schemas and readers for the raw workload tables.

Every reader takes the folder holding the tables (one Parquet dataset per table) and returns a
lazy DataFrame; column selection and filters written downstream are pushed into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _I, _L, _D, _F = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.FloatType()
_B, _H, _TS, _DT = T.ByteType(), T.ShortType(), T.TimestampType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Claim features in table order: categorical codes (*_cat), flags (*_bin) and numerics.
CLAIM_FEATURES: list[tuple[str, T.DataType]] = [
    ("ps_ind_01", _I), ("ps_ind_02_cat", _I), ("ps_ind_03", _I), ("ps_ind_04_cat", _I),
    ("ps_ind_05_cat", _I), ("ps_ind_06_bin", _I), ("ps_ind_07_bin", _I), ("ps_ind_08_bin", _I),
    ("ps_ind_09_bin", _I), ("ps_ind_15", _I), ("ps_ind_16_bin", _I), ("ps_reg_01", _D),
    ("ps_reg_02", _D), ("ps_reg_03", _D), ("ps_car_01_cat", _I), ("ps_car_02_cat", _I),
    ("ps_car_03_cat", _I), ("ps_car_04_cat", _I), ("ps_car_05_cat", _I), ("ps_car_06_cat", _I),
    ("ps_car_07_cat", _I), ("ps_car_09_cat", _I), ("ps_car_11_cat", _I), ("ps_car_11", _I),
    ("ps_car_12", _D), ("ps_car_13", _D), ("ps_car_14", _D), ("ps_car_15", _D),
    ("ps_calc_01", _D), ("ps_calc_02", _D), ("ps_calc_04", _I), ("ps_calc_15_bin", _I),
    ("ps_calc_16_bin", _I),
]
CLAIM_FEATURE_NAMES: list[str] = [n for n, _ in CLAIM_FEATURES]

# Housing columns that hold numbers (everything but keys, dates and text).
HOUSING_NUMERIC = ["full_sq", "life_sq", "kitch_sq", "floor", "max_floor", "material",
                   "build_year", "num_room", "state", "price_doc"]
MACRO_INDICATORS = ["usdrub", "eurrub", "oil_urals", "mortgage_rate", "deposits_rate", "cpi", "gdp_quart"]

SCHEMAS: dict[str, T.StructType] = {
    "departments": _schema(("department_id", _I), ("department", _S)),
    "aisles": _schema(("aisle_id", _I), ("aisle", _S), ("department_id", _I)),
    "products": _schema(("product_id", _L), ("product_name", _S), ("aisle_id", _I), ("department_id", _I)),
    "baskets": _schema(("order_id", _L), ("user_id", _L), ("eval_set", _S), ("order_number", _H),
                       ("order_dow", _B), ("order_hour_of_day", _B), ("days_since_prior_order", _F),
                       ("landed_at", _TS)),
    "basket_lines": _schema(("order_id", _L), ("product_id", _L), ("add_to_cart_order", _H), ("reordered", _B)),
    "dwellings": _schema(("id", _L), ("sale_date", _DT), ("full_sq", _D), ("life_sq", _D), ("kitch_sq", _D),
                         ("floor", _D), ("max_floor", _D), ("material", _D), ("build_year", _D),
                         ("num_room", _D), ("state", _D), ("product_type", _S), ("sub_area", _S),
                         ("price_doc", _D)),
    "macro_daily": _schema(("day", _DT), *[(c, _D) for c in MACRO_INDICATORS]),
    "policies": _schema(("id", _L), ("target", _B), *CLAIM_FEATURES),
    "model_scores": _schema(("model", _S), ("id", _L), ("fold", _B), ("score", _D)),
    "spoken_tokens": _schema(("sentence_id", _L), ("token_id", _I), ("class", _S), ("before", _S), ("after", _S)),
    "dispatch_calls": _schema(("call_id", _L), ("lat", _D), ("lng", _D), ("zip", _S), ("title", _S),
                              ("time_stamp", _TS), ("twp", _S), ("addr", _S), ("received_at", _TS)),
    "social_posts": _schema(("post_id", _L), ("username", _S), ("followers", _I), ("numberstatuses", _I),
                            ("time", _TS), ("location", _S), ("tweets", _S)),
    "conversations": _schema(("conv_id", _L), ("turn", _L), ("role", _S), ("text", _S)),
    "pages": _schema(("page_id", _L), ("url", _S), ("html", _S)),
    "documents": _schema(("doc_id", _L), ("text", _S), ("lang", _S), ("source", _S), ("n_chars", _L)),
    "labels": _schema(("doc_id", _L), ("quality", _I), ("toxic", _I)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Scan one table under its declared schema; ``columns`` prunes the scan."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    columns: Sequence[str] | None = None,
    sep: str = ",",
    encoding: str = "UTF-8",
    null_token: str | None = None,
    date_format: str | None = None,
    multiline: bool = False,
    quote: str = '"',
) -> DataFrame:
    """CSV scan with a declared (or inferred) schema, delimiter, charset, null token and dates.

    An empty ``quote`` takes quote characters as plain text.
    """
    reader = spark.read.option("header", "true").option("sep", sep).option("encoding", encoding)
    reader = reader.option("multiLine", str(multiline).lower()).option("escape", '"').option("quote", quote)
    if null_token is not None:
        reader = reader.option("nullValue", null_token)
    if date_format is not None:
        reader = reader.option("dateFormat", date_format)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    df = reader.csv(path)
    return df.select(*columns) if columns else df


def read_prediction_set(spark: SparkSession, folder: str, id_col: str = "id", score_col: str = "score") -> DataFrame:
    """A folder of headed ``(id, score)`` CSV files as one column per model, named by file stem.

    One scan reads every file; the source file of each row comes from the ``_metadata`` column.
    The model names come from the file listing (one per file), which fixes the pivot columns
    without a pass over the data. Ids missing from a file get NULL in that model's column.
    """
    from pyspark.sql import functions as F

    schema = T.StructType([T.StructField(id_col, T.LongType()), T.StructField(score_col, T.DoubleType())])
    raw = spark.read.option("header", "true").schema(schema).csv(folder)
    names = sorted({f.rstrip("/").rsplit("/", 1)[-1].rsplit(".", 1)[0] for f in raw.inputFiles()})
    model = F.regexp_extract(F.col("_metadata.file_name"), r"^(.*?)(\.[^.]*)?$", 1)
    tagged = raw.select(id_col, score_col, model.alias("_model"))
    return tagged.groupBy(id_col).pivot("_model", names).agg(F.first(score_col))
