"""Language and quality models: accuracy on held-out documents, and odd rows."""

from __future__ import annotations

import zlib

import numpy as np
from conftest import data_dir

from featureforge.llm.languages import ByteNetwork, learn_and_identify, run_identify_languages, train_network, windows
from featureforge.llm.quality import QuadraticDiscriminant, run_score_quality, score_quality


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_held_out_languages(spark):
    found = {r["doc_id"]: r for r in run_identify_languages(spark, data_dir()).collect()}
    docs = spark.read.parquet(f"{data_dir()}/documents.parquet").select("doc_id", "lang").collect()
    assert len(found) == len(docs)
    right = [found[d["doc_id"]]["lang_pred"] == d["lang"] for d in docs if is_held_out(d["doc_id"])]
    print("languages", sum(right) / len(right))
    assert sum(right) >= 0.95 * len(right)
    assert all(r["held_out"] == is_held_out(i) and 0 <= r["score"] <= 1 for i, r in found.items())


def test_held_out_quality(spark):
    found = {r["doc_id"]: r for r in run_score_quality(spark, data_dir()).collect()}
    labels = spark.read.parquet(f"{data_dir()}/labels.parquet").collect()
    tested = [r for r in labels if is_held_out(r["doc_id"])]
    right = sum(found[r["doc_id"]]["predicted"] == r["quality"] for r in tested)
    print("quality", right / len(tested))
    assert right >= 0.93 * len(tested)
    assert all(r["predicted"] == (r["score"] >= 0.7) for r in found.values())


def test_odd_texts_have_defined_results(spark):
    texts = ["hello there", None, "", "12 34 !", " \n", "é", "word " * 5000]
    docs = spark.createDataFrame([(i, t, "en" if i < 6 else None, 0.5) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, score double")
    found = {r["id"]: r["lang_pred"] for r in learn_and_identify(docs).collect()}
    assert found == {0: "en", 1: "und", 2: "und", 3: "und", 4: "und", 5: "en", 6: "en"}
    unlabelled = docs.withColumn("lang", docs["lang"].substr(9, 1)).filter("doc_id < 0").union(docs.limit(0))
    assert learn_and_identify(unlabelled).collect() == []
    labels = spark.createDataFrame([(i, i % 2) for i in range(7)] + [(None, 1)], "doc_id long, quality int")
    assert {r["id"]: 0 <= r["score"] <= 1 for r in score_quality(docs, labels).collect()} == dict.fromkeys(range(7), True)
    assert {r["score"] for r in score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_every_language_is_learned_from_different_texts(spark, monkeypatch):
    fitted = []
    monkeypatch.setattr(ByteNetwork, "fit", lambda self, data, labels, **_: fitted.append(np.bincount(labels).tolist()))
    rows = [(f"copy {i % 3}", "en") for i in range(900)] + [(f"texte {i}", "fr") for i in range(700)] + [("immer gleich", "de")] * 800
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert train_network(docs, "text", "lang", rows_per_language=50)[1] == ["de", "en", "fr"]
    for language in ("de", "en"):
        assert train_network(docs.filter(docs["lang"] == language), "text", "lang", rows_per_language=1)[1] == [language]
    assert fitted == [[1, 3, 50], [1], [1]]


def test_network_learns_by_its_gradient():
    rng = np.random.default_rng(1)
    data, labels = rng.integers(1, 256, (300, 64)).astype(np.uint8), rng.integers(0, 3, 300)
    for row, label in zip(data, labels):
        at = rng.integers(0, 60)
        row[at:at + 3] = [7, 8 + label, 9]
    network = ByteNetwork(3)
    network.fit(data, labels, epochs=40)
    assert (network.predict(data).argmax(axis=1) == labels).mean() > 0.95


def test_windows_cover_every_byte():
    texts = [b"", b"a" * 256, b"b" * 257, b"c"]
    data = np.frombuffer(b"".join(texts), np.uint8)
    parts, text, used = windows(data, np.cumsum([0, *map(len, texts)]))
    assert text.tolist() == [0, 1, 2, 2, 3] and used.tolist() == [0, 256, 256, 1, 1]
    assert b"".join(p.tobytes()[:n] for p, n in zip(parts, used)) == b"".join(texts)


def test_quality_score_compares_two_normal_densities():
    rng = np.random.default_rng(2)
    counts, means, rows = np.array([30.0, 10.0]), rng.normal(size=(2, 4)), rng.normal(size=(50, 4))
    covariances = np.array([np.cov(rng.normal(size=(4, 9))) for _ in range(2)])
    density = []
    for count, mean, covariance in zip(counts, means, covariances):
        shrunk = 0.8 * covariance + 0.2 * np.diag(np.diag(covariance)) + 1e-3 * np.eye(4)
        distance = [(row - mean) @ np.linalg.inv(shrunk) @ (row - mean) for row in rows]
        density.append(count * np.exp(-np.array(distance) / 2) / np.sqrt(np.linalg.det(shrunk)))
    found = QuadraticDiscriminant(counts, means, covariances, shrinkage=0.2).score(rows)
    assert np.allclose(found, density[1] / (density[0] + density[1]))
