"""Full-text search over the stored documents.

The index is a table of postings, one row per word and document, in order of words,
and a row of totals. It is written once and serves any number of searches: their
words are looked up together, and the order lets Spark skip files and row groups
outside the words asked for. Documents are scored by Okapi BM25.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtables.functions.json import string_field, with_parsed
from streamtables.functions.text import unicode_words
from streamtables.plans.tweets import UPSERT_DOCUMENTS_SQL, active_terms, read_terms, upsert_documents_job
from streamtables.session import new_run_dir
from streamtables.sinks.tables import read_table, write_table

SATURATION = 1.2  # BM25's k1: how soon further occurrences of a word stop to count
LENGTH_WEIGHT = 0.75  # BM25's b: how much a long document's occurrences are discounted
BEST = 10


def build_index(texts: DataFrame, folder: str) -> str:
    """Index ``texts`` (``id, text``) in the new ``folder``; texts without a word are left out."""
    words = texts.select("id", unicode_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    totals = words.agg(F.count("*").alias("documents"), F.coalesce(F.sum(F.size("words")), F.lit(0)).alias("words"))
    write_table(totals, f"{folder}/totals")
    found = words.select("id", F.size("words").alias("length"), F.explode("words").alias("word"))
    postings = found.groupBy("word", "id", "length").agg(F.count("*").alias("times"))
    ordered = postings.repartitionByRange("word", "id").sortWithinPartitions("word", "id")
    write_table(ordered, f"{folder}/postings")
    return folder


def search(spark: SparkSession, folder: str, searches: DataFrame, best: int = BEST) -> DataFrame:
    """``term, rank, id, score``: the ``best`` documents with any word of each ``term`` of ``searches``.

    Ties go to the smaller id. The case of terms does not matter to what is found."""
    documents, words = read_table(spark, f"{folder}/totals").first()
    asked = searches.select("term", F.explode(F.array_distinct(unicode_words(F.col("term")))).alias("word")).distinct()
    span = asked.agg(F.min("word"), F.max("word")).first()
    postings = read_table(spark, f"{folder}/postings").where(F.col("word").between(F.lit(span[0]), F.lit(span[1])))
    holders = postings.join(asked.select("word").distinct(), "word", "left_semi").groupBy("word").agg(F.count("*").alias("holders"))
    rarity = F.log(1 + (F.lit(documents) - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    length = (1 - LENGTH_WEIGHT) + LENGTH_WEIGHT * F.col("length") / (words / max(documents, 1))
    weight = F.col("times") * (SATURATION + 1) / (F.col("times") + SATURATION * length)
    weighed = asked.join(holders, "word").select("term", "word", rarity.alias("rarity"))
    scores = postings.join(weighed, "word").groupBy("term", "id").agg(F.round(F.sum(F.col("rarity") * weight), 6).alias("score"))
    place = F.row_number().over(Window.partitionBy("term").orderBy(F.desc("score"), "id"))
    return scores.withColumn("rank", place).where(F.col("rank") <= best).select("term", "rank", "id", "score")


def search_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index the text of every stored tweet, then search it for the tracked terms."""
    texts = with_parsed(upsert_documents_job(spark, tables_dir), "doc").select("id", string_field(F.col("_v"), "$.text").alias("text"))
    index = build_index(texts, f"{new_run_dir(spark, 'search_documents')}/index")
    return search(spark, index, active_terms(read_terms(spark, tables_dir)))


# The same result as SQL (DuckDB dialect) over the landed tables, for the tests ----------

SEARCH_DOCUMENTS_SQL = rf"""
WITH texts AS (
  SELECT id, regexp_extract_all(lower(replace(doc->>'$.text', 'İ', 'i' || chr(775))), '[\pL\pM\p{{Nd}}_]+') AS words
  FROM ({UPSERT_DOCUMENTS_SQL}) WHERE json_valid(doc) AND json_type(doc, '$.text') = 'VARCHAR'
), docs AS (
  SELECT id, words, len(words) AS length, avg(len(words)) OVER () AS mean, count(*) OVER () AS documents
  FROM texts WHERE len(words) > 0
), postings AS (
  SELECT *, count(*) OVER (PARTITION BY word) AS holders FROM (
    SELECT id, word, length, mean, documents, count(*) AS times
    FROM (SELECT * EXCLUDE (words), unnest(words) AS word FROM docs) GROUP BY ALL
  )
), terms AS (
  SELECT DISTINCT lower(replace(regexp_replace(term, '^\s+|\s+$', '', 'g'), 'İ', 'i' || chr(775))) AS term
  FROM track_terms WHERE active
), asked AS (
  SELECT DISTINCT term, unnest(regexp_extract_all(term, '[\pL\pM\p{{Nd}}_]+')) AS word FROM terms
), scores AS (
  SELECT term, id, round(sum(ln(1 + (documents - holders + 0.5) / (holders + 0.5))
    * 2.2 * times / (times + 1.2 * (0.25 + 0.75 * length / mean))), 6) AS score
  FROM asked JOIN postings USING (word) GROUP BY ALL
)
SELECT term, row_number() OVER (PARTITION BY term ORDER BY score DESC, id)::INTEGER AS rank, id, score
FROM scores QUALIFY rank <= 10
"""
