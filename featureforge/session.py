"""Session helpers: a configured local session and the shared work folder.

Jobs that persist artifacts, checkpoints or stream state write under the folder the cluster
names in ``spark.checkpoint.dir``. Only when that setting is absent (a laptop or a test run)
do we create a private scratch folder and register it as the checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "featureforge") -> SparkSession:
    """A local session configured like the cluster profile: AQE on, UI off, UTC clock."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, creating a private one if none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.replace("file:", "", 1) if current.startswith("file:/") else current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return conf
    scratch = tempfile.mkdtemp(prefix="featureforge-")
    sc.setCheckpointDir(scratch)
    return scratch


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared work folder (``<checkpoint root>/featureforge/...``)."""
    root = checkpoint_root(spark).rstrip("/")
    return "/".join([root, "featureforge", *parts])


def run_path(spark: SparkSession, name: str) -> str:
    """A new folder for one run of the job ``name``, so that no run touches the output of another."""
    return work_path(spark, name, f"run-{uuid.uuid4().hex}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on the session's file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def path_is_dir(spark: SparkSession, path: str) -> bool:
    """True if ``path`` is an existing folder on the session's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def rename_path(spark: SparkSession, src: str, dst: str) -> bool:
    """Atomic rename on the session's file system; used to publish finished outputs."""
    jvm = spark.sparkContext._jvm
    s = jvm.org.apache.hadoop.fs.Path(src)
    d = jvm.org.apache.hadoop.fs.Path(dst)
    fs = s.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.rename(s, d))


def replace_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file in one step: readers find the old content or the new, never neither."""
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    hadoop = jvm.org.apache.hadoop.fs
    target, staging = hadoop.Path(path), hadoop.Path(f"{path}.{uuid.uuid4().hex}")
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = target.getFileSystem(conf).create(staging)
    out.write(bytearray(text.encode()))
    out.close()
    options = gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
    options[0] = getattr(hadoop, "Options$Rename").OVERWRITE
    files = hadoop.FileContext.getFileContext(target.getFileSystem(conf).getUri(), conf)
    files.rename(files.makeQualified(staging), files.makeQualified(target), options)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme for local file APIs."""
    return path[5:] if path.startswith("file:") else path


def ensure_dir(path: str) -> None:
    if "://" not in path:
        os.makedirs(local_path(path), exist_ok=True)
