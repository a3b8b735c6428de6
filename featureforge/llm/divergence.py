"""How much the sources of each language differ in their words, exactly and for all pairs of sources.

A language keeps the terms that enough of its documents use. A group is a source within a language,
and its share of a term is a whole number of billionths, smoothed by one occurrence. The divergence
of one distribution from another sums, over all kept terms, the squared gap of the two shares
divided by the share in the other.

The sums form a cube: group by group by term. A task owns a cell, a block along each axis, gets the
two slices of shares that it needs and returns partial sums, which are then added up along the term
axis. Terms that a group never uses all have the same share there, so only used terms are sent.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureforge.llm.storage import returning_memory, stored

#: Letters A to Z in lower case, a to z and every byte of other scripts as they are, anything else a space.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
BILLION = 10**9

SOURCE_DIVERGENCE_SQL = r"""
WITH words AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           unnest(regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                     '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
), kept AS (
    SELECT lang, term, count(*)::HUGEINT AS uses FROM words GROUP BY ALL HAVING count(DISTINCT doc_id) >= 3
), langs AS (
    SELECT lang, count(*) AS terms, sum(uses)::HUGEINT AS uses FROM kept GROUP BY ALL
), groups AS (
    SELECT DISTINCT coalesce(lang, '') AS lang, coalesce(source, '') AS source FROM documents
), counted AS (
    SELECT lang, source, term, count(*)::HUGEINT AS uses FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL
), totals AS (
    SELECT lang, source, coalesce(sum(uses), 0)::HUGEINT AS uses FROM groups LEFT JOIN counted USING (lang, source) GROUP BY ALL
), shares AS (
    SELECT t.lang, t.source, k.term, coalesce(c.uses, 0) AS uses,
           1 + 1000000000 * (coalesce(c.uses, 0) + 1) // (t.uses + l.terms) AS p,
           1 + 1000000000 * (k.uses + 1) // (l.uses + l.terms) AS q
    FROM totals t JOIN langs l USING (lang) JOIN kept k USING (lang)
    LEFT JOIN counted c ON c.lang = t.lang AND c.source = t.source AND c.term = k.term
), pairs AS (
    SELECT a.lang, a.source, b.source AS item, coalesce(v.value, 0) AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN (
        SELECT x.lang, x.source, y.source AS item, sum((x.p - y.p) * (x.p - y.p) // y.p) AS value
        FROM shares x JOIN shares y ON x.lang = y.lang AND x.term = y.term AND x.source <> y.source GROUP BY ALL
    ) v ON v.lang = a.lang AND v.source = a.source AND v.item = b.source
), parts AS (
    SELECT lang, source, 'pair' AS part, item, value FROM pairs
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE uses > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 200
"""


def term_counts(groups_and_texts: DataFrame, most_entries: int = 1 << 20) -> DataFrame:
    """``(lang, source, term, uses, documents)`` from rows ``(lang, source, text)``.

    Tasks count in memory and send their counts on whenever they hold ``most_entries`` terms.
    """
    names = ["lang", "source", "term", "uses", "documents"]

    def sent(counts: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (uses, documents) in counts.items():
            terms = list(uses)
            yield pa.RecordBatch.from_arrays([
                pa.repeat(lang, len(terms)), pa.repeat(source, len(terms)), pa.array(terms, pa.binary()).cast(pa.string()),
                pa.array(uses.values(), pa.int64()), pa.array([documents[t] for t in terms], pa.int64())], names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, entries = {}, 0
        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                uses, documents = counts.setdefault((lang, source), (Counter(), Counter()))
                terms, before = text.translate(TERM_BYTES).split(), len(uses)
                uses.update(terms)
                documents.update(set(terms))
                entries += len(uses) - before
                if entries > most_entries:
                    yield from sent(counts)
                    counts, entries = {}, 0
        yield from sent(counts)

    partial = groups_and_texts.select("lang", "source", F.col("text").cast("binary")).mapInArrow(
        returning_memory(count), "lang string, source string, term string, uses long, documents long")
    return partial.groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("documents").alias("documents"))


def _share(uses: Column, total: Column) -> Column:
    """Smoothed share of a term in billionths, rounded down and at least 1; decimals keep it exact."""
    scaled = (uses.cast("decimal(27,0)") + 1) * F.lit(BILLION).cast("decimal(10,0)")
    return F.call_function("div", scaled, F.greatest(total, F.lit(1)).cast("decimal(27,0)")) + 1


def _cell_sums(cell: pa.Table) -> pa.Table:
    """Partial divergences of one cell: ordered pairs of its two group blocks, over its terms.

    Rows with a term hold a share; rows without one give the group's share of terms it never uses,
    and how many terms of the language that value stands for before any correction.
    """
    groups = cell.filter(pc.is_null(cell["term"]))
    used = cell.filter(pc.is_valid(cell["term"]))
    sources, blocks = groups["source"].combine_chunks(), groups["block"].to_numpy()
    unused, standing_for = groups["share"].to_numpy(), groups["terms"].to_numpy()
    term = used["term"].combine_chunks().dictionary_encode().indices.to_numpy()
    shares = np.repeat(unused[:, None], term.max(initial=-1) + 1, axis=1)
    shares[pc.index_in(used["source"].combine_chunks(), sources).to_numpy(), term] = used["share"].to_numpy()
    first, second = cell["i"][0].as_py(), cell["j"][0].as_py()
    found = []
    for other in range(len(sources)):
        rows = np.flatnonzero(blocks == (first + second - blocks[other]))
        rows = rows[rows != other]
        base = (unused[rows] - unused[other]) ** 2 // unused[other]
        gaps = (shares[rows] - shares[other]) ** 2 // shares[other] - base[:, None]
        found.append((rows, np.full(len(rows), other), gaps.sum(axis=1) + base * standing_for[other]))
    rows, others, values = (np.concatenate(c).astype(np.int64) for c in zip(*found))
    return pa.table({"lang": pa.repeat(cell["lang"][0].as_py(), len(rows)), "source": sources.take(pa.array(rows)),
                     "item": sources.take(pa.array(others)), "value": values})


def pair_divergences(shares: DataFrame, groups: DataFrame, groups_per_block: int = 32, terms_per_block: int = 1 << 14) -> DataFrame:
    """``(lang, source, item, value)`` for all ordered pairs of sources within a language.

    ``shares`` has ``(lang, source, term, share)`` for used terms. ``groups`` has every group with
    the ``share`` of a term it never uses, and the number of ``terms`` and ``sources`` of its language.
    """
    def blocks(column: str, size: int) -> Column:
        return F.greatest(F.ceil(F.col(column) / size), F.lit(1)).cast("int")

    group_blocks, term_blocks = blocks("sources", groups_per_block), blocks("terms", terms_per_block)
    placed = groups.select(
        "lang", "source", "share", "terms", F.pmod(F.xxhash64("source"), group_blocks).cast("int").alias("block"),
        group_blocks.alias("group_blocks"), term_blocks.alias("term_blocks"))
    columns = ["lang", "source", "term", "share", "terms", "block", "k", "group_blocks"]
    slices = shares.join(placed.drop("share"), ["lang", "source"]).withColumn(
        "k", F.pmod(F.xxhash64("term"), F.col("term_blocks")).cast("int")).select(columns)
    edges = placed.withColumn("k", F.explode(F.sequence(F.lit(0), F.col("term_blocks") - 1))).withColumn(
        "terms", F.when(F.col("k") == 0, F.col("terms")).otherwise(0)).withColumn("term", F.lit(None).cast("string")).select(columns)
    cells = slices.union(edges).withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("group_blocks") - 1))).select(
        "lang", "source", "term", "share", "terms", "block", "k",
        F.least("block", "partner").alias("i"), F.greatest("block", "partner").alias("j"))
    return cells.groupBy("lang", "i", "j", "k").applyInArrow(
        _cell_sums, "lang string, source string, item string, value long"
    ).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(
    docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
    least_documents: int = 3, top_terms: int = 200, groups_per_block: int = 32, terms_per_block: int = 1 << 14
) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: what sets each source of a language apart.

    Part ``pair`` ranks all other sources of the language by the divergence from them. Part ``term``
    ranks the ``top_terms`` terms that the source uses more than its language does. Every row counts
    as a document. A null language, source or text counts as an empty one; a group without any kept
    term still has its pairs, and a language without kept terms has divergences of 0.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                          for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    same_term = Window.partitionBy("lang", "term")
    kept = stored(
        term_counts(texts).withColumn("in_documents", F.sum("documents").over(same_term))
        .withColumn("lang_uses", F.sum("uses").over(same_term))
        .withColumn("place", F.row_number().over(same_term.orderBy("source")))
        .filter(F.col("in_documents") >= least_documents).drop("documents", "in_documents"), "terms")
    languages = kept.groupBy("lang").agg(F.count_if(F.col("place") == 1).alias("terms"), F.sum("uses").alias("all_uses"))
    groups = texts.select("lang", "source").distinct()
    groups = stored(
        groups.join(kept.groupBy("lang", "source").agg(F.sum("uses").alias("group_uses")), ["lang", "source"], "left")
        .join(groups.groupBy("lang").agg(F.count(F.lit(1)).alias("sources")), "lang").join(languages, "lang", "left")
        .fillna(0, ["group_uses", "terms", "all_uses"]), "groups")
    smoothed = F.col("group_uses") + F.col("terms")
    shares = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", _share(F.col("uses"), smoothed).alias("share"),
        _share(F.col("lang_uses"), F.col("all_uses") + F.col("terms")).alias("lang_share"))
    pairs = pair_divergences(
        shares.drop("lang_share"), groups.select("lang", "source", "terms", "sources", _share(F.lit(0), smoothed).alias("share")),
        groups_per_block, terms_per_block)
    gap = F.col("share") - F.col("lang_share")
    terms = shares.filter(gap > 0).select(
        "lang", "source", F.col("term").alias("item"), F.call_function("div", gap * gap, F.col("lang_share")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumns({"part": F.lit("pair"), "rank": rank}).select(columns).union(
        terms.withColumn("rank", rank).filter(F.col("rank") <= top_terms).withColumn("part", F.lit("term")).select(columns))


def run_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergences between the sources of all documents, and the terms behind them."""
    return source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))
