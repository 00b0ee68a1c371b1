"""Quality rules over documents, with boilerplate found across documents.

Each text is measured on its own first (length, symbols, repeated lines and
word windows) and fails outright if it is short or mostly repetition. Then
lines are compared across documents: normalised lines (words without case) are
hashed and the distinct documents that hold them are counted per host. A line
in more than ``max_documents`` documents of a host is boilerplate and is cut out
of the texts of all of them but the first. A document that keeps less than
``min_left`` of its words is rejected.

Line counts are combined before they are shuffled, so a line that stands on
every page of a host costs no more than another.

Defined results: a null or empty text has no words and fails. A null host
counts as a host of its own. Rows that repeat an id are rated one by one. Rows
without an id are not counted, but lose boilerplate like others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.llm.textarrays import (
    lower_ascii,
    mix,
    span_hashes,
    text_blocks,
    text_bytes,
    window_hashes,
    word_spans,
)
from streamtables.llm.workspace import new_run_dir
from streamtables.sinks.tables import read_table, write_table

MAX_DOCUMENTS = 20
MIN_LEFT = 0.5
_WINDOW = 3
_SYMBOL = np.zeros(256, dtype=np.int64)
_SYMBOL[list(b"#*$%&|<>")] = 1
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _again(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item how often its text holds it, and whether it is the first such item."""
    _, first, back, counts = np.unique(
        mix(hashes ^ mix(owner.astype(np.uint64))), return_index=True, return_inverse=True, return_counts=True
    )
    leads = np.zeros(len(hashes), dtype=bool)
    leads[first] = True
    return counts[back], leads


def measure(texts: pa.Array) -> tuple[dict[str, np.ndarray], tuple[np.ndarray, ...]]:
    """The measures of each text; and text number, place in the text, normalised hash and words of each line with a word."""
    data, offsets = text_bytes(texts)
    count = len(texts)
    starts, ends, owner = word_spans(data, offsets)
    words = np.searchsorted(owner, np.arange(count + 1))
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    measures = {
        "n_words": np.diff(words),
        "word_chars": _sums(points[ends] - points[starts], words),
        "n_symbols": _sums(_SYMBOL[data], offsets),
    }

    windows, at = window_hashes(span_hashes(data, starts, ends), owner, _WINDOW)
    repeated = at[_again(windows, owner[at])[0] > 1]
    covered = np.zeros(len(starts), dtype=bool)
    for step in range(_WINDOW):
        covered[repeated + step] = True
    measures["n_repeat_words"] = _sums(covered, words)

    # lines with a word: each runs from the break before its first word to the next break
    breaks, line, leads = _first_words(data, starts, owner)
    own = owner[leads]
    edges = np.concatenate([[-1], breaks, [len(data)]])
    begins = np.maximum(edges[line] + 1, offsets[own])
    finishes = np.minimum(edges[line + 1], offsets[own + 1])
    _, first = _again(span_hashes(data, begins, finishes), own)
    lines = np.searchsorted(own, np.arange(count + 1))
    measures["n_dup_lines"] = _sums(~first, lines)
    return measures, text_lines(data, offsets, starts, ends, owner)


def _first_words(data: np.ndarray, starts: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All line breaks; and of each line with a word the breaks before it and its first word's number."""
    breaks = np.flatnonzero(data == 10)
    line = np.searchsorted(breaks, starts)
    leads = np.flatnonzero((np.diff(line, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))
    return breaks, line[leads], leads


def text_lines(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Text number, place in the text, normalised hash and words of each line with a word."""
    breaks, line, leads = _first_words(data, starts, owner)
    own = owner[leads]
    if not len(leads):
        none = np.zeros(0, dtype=np.int64)
        return own, none, none, none
    sizes = np.diff(np.append(leads, len(starts)))
    place = np.arange(len(starts)) - np.repeat(leads, sizes)
    spelled = span_hashes(lower_ascii(data), starts, ends)
    hashes = mix(np.add.reduceat(mix(spelled + mix(place.astype(np.uint64))), leads))
    return own, line - np.searchsorted(breaks, offsets[own]), hashes.view(np.int64), sizes


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes of each text's lines."""
    for batch in batches:
        for block in text_blocks(batch):
            data, offsets = text_bytes(block.column("text"))
            own, _, hashes, _ = text_lines(data, offsets, *word_spans(data, offsets))
            bounds = pa.array(np.searchsorted(own, np.arange(block.num_rows + 1)).astype(np.int32))
            columns = block.select(["row", "doc_id", "host"]).columns
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.ListArray.from_arrays(bounds, pa.array(hashes))], ["row", "doc_id", "host", "lines"]
            )


def _rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Measures of each text, the text without the lines in ``removed``, and the words it keeps."""
    for batch in batches:
        for block in text_blocks(batch):
            measures, (own, places, hashes, words) = measure(block.column("text"))
            bounds = np.searchsorted(own, np.arange(block.num_rows + 1))
            texts, left = block.column("text").to_pylist(), measures["n_words"].copy()
            for row, removed in enumerate(block.column("removed").to_pylist()):
                if removed:
                    mine = slice(bounds[row], bounds[row + 1])
                    gone = np.isin(hashes[mine], np.array(removed, dtype=np.int64))
                    left[row] -= words[mine][gone].sum()
                    cut = set(places[mine][gone].tolist())
                    texts[row] = "\n".join(part for k, part in enumerate(texts[row].split("\n")) if k not in cut)
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id"),
                    *[pa.array(measures[name].astype(np.int64)) for name in _MEASURES],
                    pa.array(left.astype(np.int64)),
                    pa.array(texts, pa.string()),
                ],
                ["doc_id", *_MEASURES, "words_left", "text"],
            )


def rate_documents(
    docs: DataFrame, *, host: str = "source", max_documents: int = MAX_DOCUMENTS, min_left: float = MIN_LEFT
) -> DataFrame:
    """Measures and verdict of each row of ``docs``, and its text without boilerplate.

    Returns ``doc_id``, the measures of the text as given, ``words_left`` (the
    words of the returned text), ``base_failed``, ``kept`` and ``text``.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "line_frequency")
    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), F.col("text").cast("string")
    ).withColumn("row", F.xxhash64("doc_id", "host", "text"))
    lines = texts.mapInArrow(_hashed, "row bigint, doc_id bigint, host string, lines array<bigint>")
    lines = read_table(spark, write_table(lines, f"{run}/lines"))

    lines = lines.select("row", "doc_id", "host", F.explode("lines").alias("line"))
    documents = lines.where("doc_id is not null").select("host", "line", "doc_id").distinct()
    common = documents.groupBy("host", "line").agg(F.count("*").alias("documents"), F.min("doc_id").alias("first_id"))
    common = common.where(F.col("documents") > max_documents).select("host", "line", "first_id")
    common = read_table(spark, write_table(common, f"{run}/common"))
    removed = lines.join(common, ["host", "line"]).where(~F.col("doc_id").eqNullSafe(F.col("first_id")))
    removed = removed.groupBy("row").agg(F.collect_set("line").alias("removed"))
    removed = read_table(spark, write_table(removed, f"{run}/removed"))

    # merged at every size: these lists grow with the corpus, so only those of a small one could be broadcast
    columns = ", ".join(f"{name} bigint" for name in _MEASURES)
    rated = texts.join(removed.hint("merge"), "row", "left").mapInArrow(_rated, f"doc_id bigint, {columns}, words_left bigint, text string")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    kept = ~F.col("base_failed") & (F.col("words_left") >= min_left * F.col("n_words"))
    rated = rated.select("doc_id", *_MEASURES, "words_left", failed.alias("base_failed"), "text")
    return rated.select("doc_id", *_MEASURES, "words_left", "base_failed", kept.alias("kept"), "text")


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures, verdict and text without boilerplate of every document, its source being the host."""
    return rate_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
