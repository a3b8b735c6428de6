"""Divergence of sources: against a statement in SQL, with small blocks, and on odd rows."""

from __future__ import annotations

from conftest import compare_with_sql, data_dir, duck, odd_dir

from featureforge.llm.divergence import SOURCE_DIVERGENCE_SQL, run_source_divergence, source_divergence


def test_all_documents_match_sql(spark):
    compare_with_sql(spark, run_source_divergence, SOURCE_DIVERGENCE_SQL, data_dir())


def test_blocks_do_not_change_the_result(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    found = source_divergence(docs, groups_per_block=3, terms_per_block=50).collect()
    expected = duck(data_dir("sf0.001")).sql(SOURCE_DIVERGENCE_SQL).fetchall()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_odd_rows(spark, tmp_path):
    # Texts made up for this test: nulls, empty texts, a language without kept terms, a silent source.
    rows = [(1, "Ab ab-é", "x", "s"), (2, "ab É", "x", "t"), (3, "AB 7", "x", None), (4, None, "x", "silent"), (5, "", None, None),
            (6, "ab", None, "s"), (7, "lonely", "y", "s"), (8, "words", "y", "t"), (9, "é " * 40000, "x", "s"), (10, "é", "x", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    con = duck(odd_dir() or data_dir("sf0.001"))
    con.execute(f"CREATE OR REPLACE VIEW documents AS SELECT * FROM read_parquet('{tmp_path}/documents.parquet/*.parquet')")
    found = sorted(map(tuple, run_source_divergence(spark, str(tmp_path)).collect()))
    assert found == sorted(con.sql(SOURCE_DIVERGENCE_SQL).fetchall())
    assert ("y", "s", "pair", "t", 0, 1) in found and any(r[1] == "silent" for r in found)
    assert source_divergence(docs.limit(0)).collect() == []
