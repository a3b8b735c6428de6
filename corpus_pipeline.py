"""Raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and works on everything that the stage before it kept.
All but the last return documents with their columns unchanged. A stage decides by document id: an
id that is dropped goes with all its rows, and rows without an id stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureforge.llm.decontamination import benchmark_leaks
from featureforge.llm.exact_duplicates import exact_duplicates
from featureforge.llm.languages import UNDETERMINED, learn_and_identify
from featureforge.llm.near_duplicates import near_duplicate_components
from featureforge.llm.packing import pack_documents
from featureforge.llm.storage import stored
from featureforge.llm.tokenizing import tokenizer_path


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` but for the ids in ``dropped``, which are written first so that their size is known."""
    ids = stored(dropped.select(F.col("id").alias("doc_id")).distinct(), "dropped")
    return docs.join(ids, "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are surely in no language: those without text or without a letter.

    Mixed and very short texts stay, and so does everything when no document names its language.
    """
    found = learn_and_identify(docs)
    return _without(docs, found.filter((F.col("lang_pred") == UNDETERMINED) & (F.col("score") == 1)))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest id of each group of equal texts."""
    return _without(docs, exact_duplicates(docs).filter(~F.col("kept")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest id of each group of near-duplicates: shingles of 4 words, at most 4 bits apart."""
    return _without(docs, near_duplicate_components(docs, shingle_words=4, max_bits=4).filter("id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return _without(docs, benchmark_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens; one row per piece of a document."""
    # Python workers still hold memory of the stages before, so this one keeps a small word cache.
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), cached_words=1 << 17).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", keep_known_languages),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written before the next one reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
