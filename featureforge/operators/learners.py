"""Helpers around Spark MLlib estimators: feature vectors, parallel fits, network internals.

Fitting stays inside MLlib, so it is distributed over the rows. What reaches the driver is
bounded by the number of features, folds or parameter settings: coefficients, importances,
network weights and one metric row per fit.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureforge.session import path_exists, work_path


def imputed_vector(cols: Sequence[str], out: str = "x", strategy: str = "median",
                   extra: Sequence[str] = ()) -> list:
    """Pipeline stages: fill NULLs per column (learned on the fitting rows), then assemble.

    ``extra`` columns (never NULL, such as missing flags) are appended to the vector as they are.
    """
    from pyspark.ml.feature import Imputer, VectorAssembler

    filled = [f"_f_{c}" for c in cols]
    return [Imputer(inputCols=list(cols), outputCols=filled, strategy=strategy),
            VectorAssembler(inputCols=filled + list(extra), outputCol=out)]


def fit_in_parallel(tasks: Sequence[Callable[[], object]], parallelism: int = 4) -> list:
    """Run independent fits from driver threads, as MLlib's tuning classes do.

    Each task submits its own Spark jobs; running several at once keeps the executors busy
    while a single small fit waits on job scheduling.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tasks)))) as pool:
        return list(pool.map(lambda t: t(), tasks))


def positive_probability(col: str = "probability") -> Column:
    """Second element of an MLlib probability (or raw score) vector."""
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(col)[1]


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def input_fingerprint(spark: SparkSession, paths: Sequence[str], params: str) -> str:
    """Short digest of input paths, their sizes and modification times, and the parameters.

    Artifacts are stored under this digest, so a re-run over unchanged inputs resumes from
    finished pieces while changed inputs start afresh.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = [params]
    for p in paths:
        hp = jvm.org.apache.hadoop.fs.Path(p)
        fs = hp.getFileSystem(conf)
        if fs.exists(hp):
            summary = fs.getContentSummary(hp)
            parts.append(f"{p}:{summary.getLength()}:{fs.getFileStatus(hp).getModificationTime()}")
        else:
            parts.append(f"{p}:absent")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def artifact_path(spark: SparkSession, name: str, fingerprint: str, *parts: str) -> str:
    return work_path(spark, name, fingerprint, *parts)


def finished(spark: SparkSession, path: str) -> bool:
    """A written piece counts as finished once its Spark ``_SUCCESS`` marker exists."""
    return path_exists(spark, f"{path}/_SUCCESS")


def sigmoid(c: Column) -> Column:
    return 1.0 / (1.0 + F.exp(-c))


def mlp_hidden_layers(weights: Sequence[float], layers: Sequence[int], inputs: Sequence[str],
                      prefix: str = "_h") -> list[list[Column]]:
    """Column expressions for the hidden layers of an MLlib multilayer perceptron, layer by layer.

    MLlib stores, per layer with ``n_in`` inputs and ``n_out`` outputs, an n_out x n_in weight
    matrix in column-major order followed by n_out biases; hidden layers use the logistic
    function. Layer l's expressions read the columns ``<prefix><l-1>_<j>`` of the layer before
    (the named ``inputs`` for the first), so each layer is one ``select`` over the previous one
    and no unit is computed twice.
    """
    out, offset, current = [], 0, list(inputs)
    for li in range(len(layers) - 2):
        n_in, n_out = layers[li], layers[li + 1]
        w = weights[offset:offset + n_in * n_out]
        b = weights[offset + n_in * n_out:offset + n_in * n_out + n_out]
        offset += n_in * n_out + n_out
        nxt = []
        for j in range(n_out):
            z = F.lit(float(b[j]))
            for i in range(n_in):
                z = z + F.lit(float(w[j + i * n_out])) * F.col(current[i])
            nxt.append(sigmoid(z).alias(f"{prefix}{li}_{j}"))
        out.append(nxt)
        current = [f"{prefix}{li}_{j}" for j in range(n_out)]
    return out


def clip_probability(c: Column, eps: float = 1e-6) -> Column:
    return F.least(F.greatest(c, F.lit(eps)), F.lit(1 - eps))


def logit(c: Column, eps: float = 1e-6) -> Column:
    p = clip_probability(c, eps)
    return F.log(p / (1 - p))


def std_or_one(x: float | None) -> float:
    return x if x is not None and not math.isnan(x) and x > 0 else 1.0


def stacking_pipeline(estimators: Sequence, features: Sequence[str], prefix: str = "stage"):
    """A Pipeline in which each estimator also sees the predictions of the ones before it.

    Stage i assembles ``features`` plus ``<prefix>_0 .. <prefix>_{i-1}`` into its own vector and
    writes its prediction to ``<prefix>_i``; the last stage's prediction is the model output.
    Every fit is an MLlib fit over the rows; the predictions are in-sample, as in a stacking
    estimator chain.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler

    stages, previous = [], []
    for i, est in enumerate(estimators):
        vec = f"_{prefix}_x{i}"
        stages.append(VectorAssembler(inputCols=list(features) + previous, outputCol=vec, handleInvalid="keep"))
        stages.append(est.copy().setFeaturesCol(vec).setPredictionCol(f"{prefix}_{i}"))
        previous.append(f"{prefix}_{i}")
    return Pipeline(stages=stages)
