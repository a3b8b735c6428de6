"""Intermediate tables and files in the shared work folder.

A result that several later steps read is written once as Parquet below the folder named by
``spark.checkpoint.dir``. That cuts the lineage, survives the loss of executors, and gives the
planner the true size of the table when it chooses a join strategy.

Files in formats that Spark does not write (token files, web archives) are written by the tasks
themselves. Each attempt of a task writes files of its own and returns their paths; the table of
these paths is stored, so the files of failed attempts are never read.
"""

from __future__ import annotations

import ctypes
import functools
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from featureforge.session import work_path


def new_folder(spark: SparkSession, label: str) -> str:
    """A path for one run's files in the shared work folder; no two calls return the same."""
    return work_path(spark, "llm", f"{label}-{uuid.uuid4().hex}")


@contextmanager
def small_batches(spark: SparkSession, size: str = "4m") -> Iterator[None]:
    """Send at most about ``size`` bytes at a time to Python workers, so long texts don't add up in memory."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, size)
    try:
        yield
    finally:
        spark.conf.set(key, before)


@contextmanager
def dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of each query as soon as it ends, for jobs that store what they read again."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def returning_memory(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``work`` for ``mapInArrow``, giving the memory it has freed back to the system when a task ends.

    Spark reuses Python workers, and each would otherwise keep the peak of every step it has run.
    """
    @functools.wraps(work)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)
    return run


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder and return a reader of the written table."""
    path = new_folder(df.sparkSession, label)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stored_meanwhile(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like ``stored``, for a table that nothing reads after the block: its folder is removed then."""
    spark = df.sparkSession
    path = new_folder(spark, label)
    with small_batches(spark):
        df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def _located(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def create_file(path: str) -> pa.NativeFile:
    """Open a new file in the shared work folder for writing, from any task."""
    system, place = _located(path)
    system.create_dir(place.rsplit("/", 1)[0], recursive=True)
    return system.open_output_stream(place)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for reading from front to back."""
    system, place = _located(path)
    return system.open_input_stream(place)
