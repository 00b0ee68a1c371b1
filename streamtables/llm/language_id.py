"""Identify the language of web pages by fusing several kinds of evidence.

A page's visible text gives likelihoods by character trigrams. Its markup may
declare a language, its address may name one in a path part, and the host name's
last part may hint at one, whatever it is. How far these three can be trusted is
measured on the corpus itself: grouped aggregation compares them with what the
texts say. Hosts tend to keep
to a language, so each host has a prior, smoothed towards its site's (the last
two parts of the host name), which is smoothed towards the whole corpus's. All
factors are combined by Bayes' rule.

Only the trigram table is fitted on a bounded sample of labelled texts
(about ``max_texts`` per language); everything else covers all pages. Host counts are
sums combined before the shuffle, so one host may hold most pages.

Defined results: a page without visible text is judged by the other evidence
alone; without an address it has the corpus's prior. A null page is empty.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtables.llm.textarrays import lower_ascii, text_blocks, text_bytes
from streamtables.llm.workspace import new_run_dir
from streamtables.sinks.tables import read_table, write_table

TRIGRAM_BITS = 16
# trigrams of one text are far from independent; so many count as one piece of evidence
TRIGRAMS_PER_EVIDENCE = 8.0
HOST_WEIGHT = 10.0
_HIDDEN = re.compile(r"<(script|style|nav)\b", re.IGNORECASE)
_CLOSING = {name: re.compile(rf"</{name}\s*>", re.IGNORECASE) for name in ("script", "style", "nav")}
_COMMENT = re.compile("-->")
_PAGE_TAG = re.compile(r"<html\b", re.IGNORECASE)
_DECLARED = re.compile(r"\blang\s*=\s*[\"']?([a-zA-Z]{2,3})", re.IGNORECASE)


def visible_text(html: str | None) -> str:
    """A page's text without markup, scripts, styles and navigation.

    An element or comment that is never closed hides nothing but its tag. Each
    part of the page is read at most once for every kind of closing."""
    html, shown, at = html or "", [], 0
    unclosed: set[re.Pattern[str]] = set()
    while (start := html.find("<", at)) >= 0:
        element = _HIDDEN.match(html, start)
        closing = _COMMENT if html.startswith("<!--", start) else _CLOSING[element[1].lower()] if element else None
        end = None
        if closing is not None and closing not in unclosed:
            end = closing.search(html, start + 4)
            if end is None:
                unclosed.add(closing)
        stop = end.end() if end else html.find(">", start) + 1
        if not stop:
            break
        shown += html[at:start], " "
        at = stop
    return "".join(shown) + html[at:]


def declared_language(html: str | None) -> str:
    """The language that a page's html tag names, wherever the tag stands; empty if there is none."""
    html, at = html or "", 0
    while tag := _PAGE_TAG.search(html, at):
        at = html.find(">", tag.end())
        at = len(html) if at < 0 else at
        if match := _DECLARED.search(html, tag.end(), at):
            return match[1].lower()
    return ""


def _trigrams(data: np.ndarray) -> np.ndarray:
    """The table place of the three bytes that start at each byte but the last two."""
    data = lower_ascii(data).astype(np.uint32)
    joined = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
    return (joined * np.uint32(2654435761)) >> np.uint32(32 - TRIGRAM_BITS)


def fit_trigrams(texts: DataFrame, *, max_texts: int = 500) -> tuple[list[str], np.ndarray]:
    """Languages and the log probability of every trigram in each, from ``texts`` (text, lang).

    About ``max_texts`` of each language are read, chosen by a hash of the text."""
    known = texts.where("text is not null and lang is not null").select(F.col("lang").cast("string"), "text")
    share = known.groupBy("lang").agg((max_texts / F.count("*")).alias("share"))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / F.lit(1 << 20)
    sample = known.join(F.broadcast(share), "lang").where(place < F.col("share")).select("lang", "text")

    def count(table: pa.Table) -> pa.Table:
        data, _ = text_bytes(table["text"].combine_chunks())
        counts = np.bincount(_trigrams(data), minlength=1 << TRIGRAM_BITS) if len(data) > 2 else np.zeros(1 << TRIGRAM_BITS)
        return pa.table({"lang": table["lang"].slice(0, 1), "counts": pa.array([counts.astype(np.int64)], pa.list_(pa.int64()))})

    rows = sorted(sample.groupBy("lang").applyInArrow(count, "lang string, counts array<bigint>").collect())
    if not rows:
        raise ValueError("there are no labelled texts to learn languages from")
    counts = np.array([row["counts"] for row in rows], dtype=float) + 0.5
    return [row["lang"] for row in rows], np.log(counts / counts.sum(axis=1, keepdims=True))


def page_evidence(pages: DataFrame, languages: list[str], table: np.ndarray) -> DataFrame:
    """``page_id, host, site, declared, named, ending, text``: likelihoods of the text and what markup and address say."""
    named = "|".join(map(re.escape, languages))
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1))
    path = F.regexp_extract(F.lower("url"), rf"^[a-z][a-z0-9+.-]*://[^/?#]+/({named})(?:[/?#]|$)", 1)
    ending = F.regexp_extract(host, r"\.([^.0-9][^.]*)\.?$", 1)
    given = pages.select(
        F.col("page_id").cast("bigint"),
        F.coalesce(host, F.lit("")).alias("host"),
        F.coalesce(path, F.lit("")).alias("named"),
        F.coalesce(ending, F.lit("")).alias("ending"),
        F.col("html").cast("string").alias("text"),
    )

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                html = block.column("text").to_pylist()
                declared = list(map(declared_language, html))
                data, offsets = text_bytes(pa.array(map(visible_text, html), pa.string()))
                scores = np.zeros((block.num_rows, len(languages)))
                if len(data) > 2:
                    places = _trigrams(data)
                    begins, ends = np.minimum(offsets[:-1], len(places)), np.clip(offsets[1:] - 2, 0, len(places))
                    for k in range(len(languages)):
                        total = np.concatenate([[0.0], np.cumsum(table[k][places])])
                        scores[:, k] = total[np.maximum(begins, ends)] - total[begins]
                scores = (scores - scores.max(axis=1, keepdims=True)) / TRIGRAMS_PER_EVIDENCE
                likely = np.exp(np.maximum(scores, -30.0))
                lists = pa.FixedSizeListArray.from_arrays(pa.array(likely.ravel()), len(languages))
                columns = [block.column(name) for name in ("page_id", "host", "named", "ending")]
                columns += [pa.array(declared, pa.string()), lists.cast(pa.list_(pa.float64()))]
                yield pa.RecordBatch.from_arrays(columns, ["page_id", "host", "named", "ending", "declared", "text"])

    schema = "page_id bigint, host string, named string, ending string, declared string, text array<double>"
    site = F.array_join(F.slice(F.reverse(F.split("host", r"\.")), 1, 2), ".")
    return given.mapInArrow(weigh, schema).withColumn("site", site)


def _normalised(values: Column) -> Column:
    total = F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
    return F.transform(values, lambda x: x / total)


def _product(*factors: Column) -> Column:
    first, *rest = factors
    for factor in rest:
        first = F.zip_with(first, factor, lambda a, b: a * b)
    return _normalised(first)


def identify_languages(pages: DataFrame, texts: DataFrame, *, max_texts: int = 500) -> DataFrame:
    """``page_id, lang, probability, declared, text_lang`` per row of ``pages`` (page_id, url, html).

    ``texts`` (text, lang) teaches the trigram table; ``text_lang`` is what the
    text alone suggests.
    """
    spark = pages.sparkSession
    run = new_run_dir(spark, "language_id")
    languages, table = fit_trigrams(texts, max_texts=max_texts)
    evidence = page_evidence(pages, languages, table).withColumn("text", _normalised(F.col("text")))
    evidence = read_table(spark, write_table(evidence, f"{run}/evidence"))
    count = len(languages)

    def sums(weights: str = "text") -> list[Column]:
        return [F.sum(F.col(weights)[k]).alias(f"n{k}") for k in range(count)]

    totals = evidence.groupBy().agg(*sums()).first()
    corpus = [((totals[k] or 0.0) + 1.0) / (sum(n or 0.0 for n in totals) + count) for k in range(count)]

    def trust(column: str) -> DataFrame:
        """Likelihood of each value of ``column`` under every language, as the texts have it."""
        likely = [(F.col(f"n{k}") + 0.5) / (corpus[k] * F.sum("all").over(Window.partitionBy(F.lit(1))) + 1.0) for k in range(count)]
        counted = evidence.groupBy(column).agg(*sums(), F.count("*").alias("all"))
        return counted.select(column, F.when(F.col(column) != "", F.array(*likely)).alias(f"{column}_likely"))

    even = F.array(*[F.lit(1.0)] * count)
    fused = evidence
    for column in ("declared", "named", "ending"):
        fused = fused.join(trust(column), column, "left")
    page = _product("text", *[F.coalesce(f"{column}_likely", even) for column in ("declared", "named", "ending")]).alias("page")
    fused = read_table(spark, write_table(fused.select("page_id", "host", "site", "declared", "text", page), f"{run}/pages"))

    def smoothed(counts: list[str], above: list[Column]) -> Column:
        total = sum((F.col(name) for name in counts[1:]), F.col(counts[0]))
        return F.array(*[(F.col(n) + HOST_WEIGHT * p) / (total + HOST_WEIGHT) for n, p in zip(counts, above)])

    names = [f"n{k}" for k in range(count)]
    sites = fused.groupBy("site").agg(*sums("page")).select("site", smoothed(names, list(map(F.lit, corpus))).alias("above"))
    hosts = fused.groupBy("site", "host").agg(*sums("page")).join(sites, "site")
    hosts = hosts.select("host", smoothed(names, [F.col("above")[k] for k in range(count)]).alias("prior"))
    known = F.array(*map(F.lit, languages))
    result = fused.join(hosts, "host", "left").withColumn("fused", _product("page", "prior"))
    best = F.array_position("fused", F.array_max("fused")).cast("int")
    return result.select(
        "page_id",
        known[best - 1].alias("lang"),
        F.array_max("fused").alias("probability"),
        F.when(F.col("declared") != "", F.col("declared")).alias("declared"),
        known[F.array_position("text", F.array_max("text")).cast("int") - 1].alias("text_lang"),
    )


def languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every page; documents with a known language teach the trigrams."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return identify_languages(spark.read.parquet(f"{tables_dir}/pages.parquet"), documents)
