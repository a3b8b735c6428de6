"""Linear projections of numeric columns: principal components, truncated SVD, FastICA, random.

Every fit needs only small matrices: the d x d Gram matrix of the columns comes from one
aggregation (map-side partial sums, one row to the driver), and each FastICA step is one more
aggregation of k x k sums. Applying a projection is a plain column expression per component,
so it runs inside whole-stage code generation next to the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureforge.session import checkpoint_root


def gram_matrix(df: DataFrame, cols: Sequence[str]) -> tuple[np.ndarray, np.ndarray, int]:
    """Sums of pairwise products, column sums and row count, from one aggregation."""
    d = len(cols)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)]
    aggs += [F.sum(F.col(cols[i]).cast("double") * F.col(cols[j]).cast("double")).alias(f"p{i}_{j}")
             for i in range(d) for j in range(i, d)]
    row = df.agg(*aggs).collect()[0]
    g = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            g[i, j] = g[j, i] = row[f"p{i}_{j}"] or 0.0
    s = np.array([row[f"s{i}"] or 0.0 for i in range(d)])
    return g, s, int(row["n"])


def top_eigenvectors(m: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Largest k eigenpairs of a symmetric matrix, signs fixed so each vector's largest entry is positive."""
    vals, vecs = np.linalg.eigh(m)
    order = np.argsort(vals)[::-1][:k]
    vals, vecs = vals[order], vecs[:, order]
    for j in range(vecs.shape[1]):
        if vecs[np.argmax(np.abs(vecs[:, j])), j] < 0:
            vecs[:, j] = -vecs[:, j]
    return vals, vecs


def project(cols: Sequence[str], matrix: np.ndarray, names: Sequence[str],
            shift: np.ndarray | None = None) -> list[Column]:
    """Column j = sum_i (x_i - shift_i) * matrix[i, j]."""
    out = []
    for j, name in enumerate(names):
        e = F.lit(0.0)
        for i, c in enumerate(cols):
            x = F.col(c).cast("double") - (float(shift[i]) if shift is not None else 0.0)
            e = e + x * float(matrix[i, j])
        out.append(e.alias(name))
    return out


def pca_fit(df: DataFrame, cols: Sequence[str], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean, loading matrix (d x k) and variances of the first k principal components."""
    g, s, n = gram_matrix(df, cols)
    mean = s / max(n, 1)
    cov = g / max(n, 1) - np.outer(mean, mean)
    vals, vecs = top_eigenvectors(cov, k)
    return mean, vecs, np.maximum(vals, 0.0)


def svd_fit(df: DataFrame, cols: Sequence[str], k: int) -> np.ndarray:
    """Right singular vectors (d x k) of the uncentred data matrix: eigenvectors of X^T X."""
    g, _, _ = gram_matrix(df, cols)
    return top_eigenvectors(g, k)[1]


def random_projection_matrix(d: int, k: int, seed: int) -> np.ndarray:
    """Gaussian projection matrix with entries N(0, 1/k)."""
    return np.random.default_rng(seed).normal(0.0, 1.0 / np.sqrt(k), size=(d, k))


def sparse_projection_matrix(d: int, k: int, seed: int) -> np.ndarray:
    """Projection matrix that is zero but for a share of 1/sqrt(d), with entries of mean 0 and variance 1/k."""
    rng = np.random.default_rng(seed)
    signs = np.where(rng.random((d, k)) < 0.5, -1.0, 1.0)
    return np.where(rng.random((d, k)) < d**-0.5, signs * (d**0.5 / k) ** 0.5, 0.0)


def sparse_projection(cols: Sequence[str], matrix: np.ndarray) -> Column:
    """The row times ``matrix`` as one array column; zero entries take no work."""
    return F.array(*[sum((F.col(c) * float(w) for c, w in zip(cols, weights) if w), F.lit(0.0)) for weights in matrix.T])


def _decorrelate(w: np.ndarray) -> np.ndarray:
    vals, vecs = np.linalg.eigh(w @ w.T)
    return vecs @ np.diag(1.0 / np.sqrt(np.maximum(vals, 1e-12))) @ vecs.T @ w


def fast_ica_fit(white: DataFrame, cols: Sequence[str], seed: int, max_iter: int = 200,
                 tol: float = 1e-4) -> np.ndarray:
    """Unmixing matrix (k x k) of symmetric FastICA with the log-cosh contrast on whitened columns.

    Each step computes E[tanh(W z) z^T] and E[1 - tanh^2(W z)] with one aggregation over the rows.
    """
    k = len(cols)
    w = _decorrelate(np.random.default_rng(seed).normal(size=(k, k)))
    data = white.select(*cols).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for _ in range(max_iter):
            u = [F.tanh(sum((F.col(cols[j]) * float(w[i, j]) for j in range(k)), F.lit(0.0))) for i in range(k)]
            aggs = [F.avg(u[i] * F.col(cols[j])).alias(f"a{i}_{j}") for i in range(k) for j in range(k)]
            aggs += [F.avg(1.0 - u[i] * u[i]).alias(f"d{i}") for i in range(k)]
            row = data.agg(*aggs).collect()[0]
            a = np.array([[row[f"a{i}_{j}"] for j in range(k)] for i in range(k)])
            dg = np.array([row[f"d{i}"] for i in range(k)])
            new = _decorrelate(a - dg[:, None] * w)
            done = np.max(np.abs(np.abs(np.einsum("ij,ij->i", new, w)) - 1.0)) < tol
            w = new
            if done:
                break
    finally:
        data.unpersist()
    return w


def sparse_components(rows: DataFrame, weights: DataFrame, k: int, spare: int = 8, rounds: int = 8) -> DataFrame:
    """``(row, components)``: centred scores of each row on the first ``k`` principal components.

    ``weights`` holds the non-zero cells ``(row, term, weight)`` of a matrix of any width; ``rows`` lists
    all its rows once. A subspace of ``k + spare`` directions is multiplied by the matrix and its
    transpose ``rounds`` times, each a join and a sum. The driver sees only square tables of that many
    directions. With fewer than ``k`` directions of any variance, the remaining scores are 0.
    """
    checkpoint_root(rows.sparkSession)
    size = k + spare
    names = [f"v{i}" for i in range(size)]
    weights = weights.checkpoint()
    count = rows.count()

    def gram(df: DataFrame) -> np.ndarray:
        cells = [(i, j) for i in range(size) for j in range(i + 1)]
        sums = df.agg(*[F.sum(F.col(names[i]) * F.col(names[j])) for i, j in cells]).first()
        out = np.zeros((size, size))
        for (i, j), value in zip(cells, sums):
            out[i, j] = out[j, i] = value or 0.0
        return out

    def turned(df: DataFrame, key: str, by: np.ndarray) -> DataFrame:
        return df.select(key, *[sum((F.col(n) * float(x) for n, x in zip(names, column)), F.lit(0.0)).alias(name)
                                for name, column in zip(names, by.T)])

    def multiplied(directions: DataFrame, key: str, to: str) -> DataFrame:
        return weights.join(directions, key).groupBy(to).agg(*[F.sum(F.col("weight") * F.col(n)).alias(n) for n in names])

    def scores(directions: DataFrame) -> DataFrame:
        found = multiplied(directions, "term", "row").checkpoint()
        means = found.agg(*[F.sum(n) for n in names]).first()
        return rows.join(found, "row", "left").select(
            "row", *[(F.coalesce(n, F.lit(0.0)) - (m or 0.0) / max(count, 1)).alias(n) for n, m in zip(names, means)])

    directions = weights.select("term").distinct().select(
        "term", *[(F.pmod(F.xxhash64("term", F.lit(i)), F.lit(1 << 20)) / float(1 << 19) - 1).alias(n)
                  for i, n in enumerate(names)])
    for _ in range(rounds):
        product = multiplied(scores(directions), "row", "term").checkpoint()
        values, vectors = np.linalg.eigh(gram(product))
        scale = np.where(values > max(values[-1], 0) * 1e-12, 1 / np.sqrt(np.maximum(values, 1e-300)), 0.0)
        directions = turned(product, "term", vectors * scale)
    final = scores(directions)
    _, vectors = np.linalg.eigh(gram(final))
    return turned(final, "row", vectors[:, ::-1]).select("row", F.array(*names[:k]).alias("components"))
