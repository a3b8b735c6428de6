"""Lodging reviews from stored web pages: one record per review, and what guests complain about.

Pages are parsed where they lie, in Arrow batches. Everything after that works on columns.

``run_*`` functions take a session and the table folder; ``*_SQL`` constants state the same
results in DuckDB SQL for the test suite.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureforge.functions.markup import marked_records
from featureforge.sources.tables import read_table

REVIEW_PARTS = frozenset(["venue", "reviewer", "country", "title", "date", "score", "neg", "pos", "tag", "given"])
NO_NEGATIVE, NO_POSITIVE = "No Negative", "No Positive"
RECENT_DAYS = 730
#: Words that say nothing about a complaint.
FILLER_WORDS = ["a", "an", "the", "and", "or", "of", "to", "in"]
TOP_WORDS = 10


def _plain(text: Column) -> Column:
    """Letters and digits of A to Z and 0 to 9, anything between them one space."""
    return F.trim(F.regexp_replace(text, "[^A-Za-z0-9]+", " "))


def review_records(pages: DataFrame) -> DataFrame:
    """One row per review of ``pages`` (page_id, fetched_on, html), numbered from 1 within its page.

    A part that a review lacks is NULL, but for the two texts, which have placeholders, the tags and the
    number of reviews given. So is a date or score that can't be read, and ``recent`` without a date.
    Parts that occur twice count once, the first time.
    """
    texts = pa.map_(pa.string(), pa.list_(pa.string()))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page, fetched, html in zip(*(batch.column(i) for i in range(3))):
                records, outside = marked_records(html.as_py(), "review", REVIEW_PARTS)
                if records:
                    venue = {"venue": outside.get("venue") or [v for r in records for v in r.get("venue", [])]}
                    yield pa.RecordBatch.from_arrays([
                        pa.repeat(page, len(records)), pa.repeat(fetched, len(records)), pa.array(range(1, len(records) + 1), pa.int32()),
                        pa.array([list((r | venue).items()) for r in records], texts)], ["page_id", "fetched_on", "position", "parts"])

    found = pages.filter(F.col("html").isNotNull()).select("page_id", "fetched_on", "html").mapInArrow(
        parse, "page_id bigint, fetched_on date, position int, parts map<string, array<string>>")

    def first(name: str) -> Column:
        return F.get(F.col("parts")[name], F.lit(0))

    def words(text: str, placeholder: str) -> Column:
        return F.when(F.col(text).isin("", placeholder), 0).otherwise(F.size(F.split(text, " "))).cast("int")

    spaced = {name: F.trim(F.regexp_replace(first(name), r"\s+", " ")) for name in ("date", "score")}
    given = F.regexp_extract(F.regexp_replace(first("given"), "[,.]", ""), r"(\d+)", 1)
    return found.select(
        "page_id", "position", "fetched_on", *[_plain(first(name)).alias(name) for name in ("venue", "reviewer", "country", "title")],
        F.try_to_timestamp(spaced["date"], F.lit("d MMMM yyyy")).cast("date").alias("review_date"),
        spaced["score"].try_cast("double").alias("score"),
        F.coalesce(_plain(first("neg")), F.lit(NO_NEGATIVE)).alias("negative"),
        F.coalesce(_plain(first("pos")), F.lit(NO_POSITIVE)).alias("positive"),
        F.coalesce(F.transform(F.col("parts")["tag"], _plain), F.array().cast("array<string>")).alias("tags"),
        F.coalesce(given.try_cast("int"), F.lit(0)).alias("reviews_given"),
    ).select(
        "page_id", "position", "venue", "reviewer", "country", "review_date", "score", "title",
        "negative", words("negative", NO_NEGATIVE).alias("negative_words"), "positive", words("positive", NO_POSITIVE).alias("positive_words"),
        "tags", "reviews_given", (F.datediff("fetched_on", "review_date") <= RECENT_DAYS).alias("recent"))


def run_page_review_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review of the stored pages."""
    return review_records(read_table(spark, data_dir, "review_pages"))


def _part_sql(name: str) -> str:
    return rf"""(?s)<\w+[^>]*?class=["'](?:[^"']* )?{name}(?: [^"']*)?["'][^>]*>(.*?)</(?:h1|h3|span|p|li)>"""


def _plain_sql(text: str) -> str:
    return f"trim(regexp_replace(regexp_replace({text}, '<[^>]*>|&#?[A-Za-z0-9]+;', chr(1), 'g'), '[^A-Za-z0-9]+', ' ', 'g'))"


def _first_sql(name: str) -> str:
    return f"regexp_extract_all(block, '{_part_sql(name)}', 1)[1]".replace("[\"']", "[\"'']").replace("[^\"']", "[^\"'']")


# Holds for pages whose review elements have no inner element of their own kind and whose inline tags stand at word ends.
PAGE_REVIEW_RECORDS_SQL = f"""
WITH pages AS (
    SELECT page_id, fetched_on, regexp_replace(html, '(?s)<!--.*?-->', '', 'g') AS html FROM review_pages
), blocks AS (
    SELECT page_id, fetched_on, {_first_sql("venue").replace("block", "html")} AS venue,
           regexp_extract_all(html, '(?s)<article[^>]*?class=["''](?:[^"'']* )?review(?: [^"'']*)?["''][^>]*>(.*?)</article>', 1) AS found FROM pages
), reviews AS (
    SELECT page_id, fetched_on, venue, unnest(found) AS block, generate_subscripts(found, 1)::INT AS position FROM blocks
), parts AS (
    SELECT page_id, position, {_plain_sql("venue")} AS venue, {_plain_sql(_first_sql("reviewer"))} AS reviewer,
           {_plain_sql(_first_sql("country"))} AS country,
           strptime(trim(regexp_replace({_first_sql("date")}, '\\s+', ' ', 'g')), '%-d %B %Y')::DATE AS review_date,
           trim(regexp_replace({_first_sql("score")}, '\\s+', ' ', 'g'))::DOUBLE AS score, {_plain_sql(_first_sql("title"))} AS title,
           coalesce({_plain_sql(_first_sql("neg"))}, '{NO_NEGATIVE}') AS negative,
           coalesce({_plain_sql(_first_sql("pos"))}, '{NO_POSITIVE}') AS positive,
           list_transform({_first_sql("tag")[:-3]}, lambda t: {_plain_sql("t")}) AS tags,
           coalesce(regexp_extract({_first_sql("given")}, '\\d+')::INT, 0) AS reviews_given, fetched_on
    FROM reviews
)
SELECT page_id, position, venue, reviewer, country, review_date, score, title,
       negative, CASE WHEN negative IN ('', '{NO_NEGATIVE}') THEN 0 ELSE len(string_split(negative, ' ')) END::INT AS negative_words,
       positive, CASE WHEN positive IN ('', '{NO_POSITIVE}') THEN 0 ELSE len(string_split(positive, ' ')) END::INT AS positive_words,
       tags, reviews_given, date_diff('day', review_date, fetched_on) <= {RECENT_DAYS} AS recent
FROM parts
"""


def venue_complaints(records: DataFrame) -> DataFrame:
    """Recent reviews, mean score, share of complaints and the words in most complaints, per venue.

    Reviews without a venue name share one row. Words are counted once per complaint and venue before
    they are ranked, so a venue with many reviews sends no more than its distinct words.
    """
    recent = records.filter("recent").select("page_id", "position", "venue", "score", "negative", (F.col("negative_words") > 0).alias("complaint"))
    venues = recent.groupBy("venue").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("score").alias("mean_score"), F.count_if("complaint").alias("complaints"))
    words = recent.filter("complaint").select("venue", F.explode(F.array_distinct(F.split(F.lower("negative"), " "))).alias("word"))
    counted = words.filter(~F.col("word").isin(FILLER_WORDS)).groupBy("venue", "word").agg(F.count(F.lit(1)).alias("n"))
    ranked = counted.withColumn("rank", F.row_number().over(Window.partitionBy("venue").orderBy(F.desc("n"), "word"))).filter(
        F.col("rank") <= TOP_WORDS)
    top = ranked.groupBy(F.col("venue").alias("named")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "word"))), lambda r: r["word"]).alias("words"))
    return venues.join(top, F.col("venue").eqNullSafe(F.col("named")), "left").select(
        "venue", "reviews", "mean_score", "complaints", (F.col("complaints") / F.col("reviews")).alias("complaint_share"),
        F.coalesce("words", F.array().cast("array<string>")).alias("words"))


def run_venue_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per venue over the reviews of all stored pages."""
    return venue_complaints(run_page_review_records(spark, data_dir))


VENUE_COMPLAINTS_SQL = f"""
WITH records AS ({PAGE_REVIEW_RECORDS_SQL}), recent AS (SELECT * FROM records WHERE recent), words AS (
    SELECT venue, word, count(*) AS n FROM (
        SELECT DISTINCT page_id, position, venue, unnest(string_split(lower(negative), ' ')) AS word FROM recent WHERE negative_words > 0)
    WHERE word NOT IN ({", ".join(f"'{w}'" for w in FILLER_WORDS)}) GROUP BY ALL
), ranked AS (
    SELECT venue, word, row_number() OVER (PARTITION BY venue ORDER BY n DESC, word) AS rank FROM words QUALIFY rank <= {TOP_WORDS}
), top AS (SELECT venue, list(word ORDER BY rank) AS words FROM ranked GROUP BY venue), venues AS (
    SELECT venue, count(*) AS reviews, avg(score) AS mean_score, count(*) FILTER (negative_words > 0) AS complaints FROM recent GROUP BY venue
)
SELECT v.venue, reviews, mean_score, complaints, complaints / reviews AS complaint_share, coalesce(words, []) AS words
FROM venues v LEFT JOIN top t ON v.venue IS NOT DISTINCT FROM t.venue
"""
