"""Find personal data by form, and by the contexts that such data appear in.

Emails, IP addresses, payment cards and phone numbers with their usual form are
found directly. These seeds then teach the corpus's own contexts: the two words
before a seed are a pattern, and every other identifier-like string after the
same words is a candidate. Patterns and candidates form a graph that is scored
in turns: a pattern is trusted by the share of its occurrences that lead to
trusted strings, a string by the patterns that lead to it. A string that earns
enough belief is reported wherever it stands, as data of its patterns' kind, and
is a seed from then on: it may complete further patterns, which lead to further
strings. This goes on until no string is added.

A pattern's occurrences are counted over all texts, whatever follows, so common
words before a few seeds earn no trust. Tables of patterns and candidates are
joined and grouped, never collected; only a bitmap of fixed size, which tells
the counting pass which contexts can matter, reaches every task.

Defined results: a null or empty text holds nothing; equal texts have equal
spans; positions are code points with exclusive ends; candidates never overlap
the spans found by form.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.llm.bitmaps import bitmap_places, key_bitmap
from streamtables.llm.textarrays import lower_ascii, span_hashes, text_blocks, text_bytes, window_hashes, word_spans
from streamtables.llm.workspace import new_run_dir
from streamtables.sinks.tables import read_table, write_table

KINDS = ("email", "ip", "card", "phone")
_EMAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_EMAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LIKE = re.compile(r"[0-9](?:[ ().-]{0,2}[0-9]){5,18}(?![0-9])|[^\s@]{1,64}@[^\s@]{1,255}")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_SPANS = "array<struct<kind:int,start:bigint,end:bigint>>"


def _passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def spans_by_form(text: str) -> list[tuple[int, int, int]]:
    """Kind number, start and end of every email, IP address, card and phone number."""
    found = []
    done = 0
    for host in _EMAIL_HOST.finditer(text):
        start = host.start()
        while start > done and text[start - 1] in _EMAIL_NAME:
            start -= 1
        if start < host.start():
            done = host.end()
            found.append((0, start, done))
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append((1, *match.span()))
    for match in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", match[0])
        if 16 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append((2, *match.span()))
    for match in _PHONE.finditer(text):
        if 8 <= len(_NOT_DIGIT.sub("", match[0])) <= 15:
            found.append((3, *match.span()))
    return found


def _contexts(text: str, starts: list[int]) -> list[str]:
    """For each start, the two words before the word that it lies in; empty if there are not two."""
    words = [match.span() for match in _WORD.finditer(text)] if starts else []
    begins = [begin for begin, _ in words]
    places = [bisect_right(begins, start) - 1 for start in starts]
    return [" ".join(text[a:b] for a, b in words[at - 2 : at]) if at >= 2 else "" for at in places]


def _apart(taken: list[tuple[int, int]]) -> Callable[[int, int], bool]:
    """Tells whether a span overlaps none of ``taken``."""
    taken = sorted(taken)
    begins = [start for start, _ in taken]
    reached = list(accumulate((end for _, end in taken), max))

    def apart(start: int, end: int) -> bool:
        before = bisect_left(begins, end)
        return not before or reached[before - 1] <= start

    return apart


def _context_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all two-word contexts, without case, and the text number of each."""
    data, offsets = text_bytes(texts)
    data = lower_ascii(data)
    starts, ends, owner = word_spans(data, offsets)
    hashes, at = window_hashes(span_hashes(data, starts, ends), owner, 2)
    return hashes.view(np.int64), owner[at]


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text: its spans by form, and contexts and values of these and of candidates."""
    for batch in batches:
        spans, finds, contexts = [], [], []
        for row, text in enumerate(batch.column("text").to_pylist()):
            own = spans_by_form(text or "")
            spans.append([{"kind": k, "start": a, "end": b} for k, a, b in own])
            apart = _apart([(a, b) for _, a, b in own])
            own += [(-1, *match.span()) for match in _LIKE.finditer(text or "") if apart(*match.span())]
            contexts += _contexts(text or "", [a for _, a, _ in own])
            for kind, a, b in own:
                value = hashlib.blake2b(text[a:b].encode("utf-8", "replace"), digest_size=8).digest()
                finds.append((row, kind, a, b, int.from_bytes(value, "little", signed=True)))
        hashes, owner = _context_hashes(pa.array(contexts, pa.string()))
        patterns = dict(zip(owner.tolist(), hashes.tolist()))
        by_row: list[list[dict]] = [[] for _ in spans]
        for number, (row, kind, a, b, value) in enumerate(finds):
            by_row[row].append({"kind": kind, "start": a, "end": b, "value": value, "pattern": patterns.get(number)})
        span = pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())])
        find = pa.struct([*span, pa.field("value", pa.int64()), pa.field("pattern", pa.int64())])
        yield pa.RecordBatch.from_arrays(
            [*batch.select(["doc_id", "text_key"]).columns, pa.array(spans, pa.list_(span)), pa.array(by_row, pa.list_(find))],
            ["doc_id", "text_key", "spans", "finds"],
        )


def _count_contexts(bitmap: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch):
            hashes, owner = _context_hashes(block.column("text"))
            followed = np.append(owner[1:] == owner[:-1], False)
            patterns, counts = np.unique(hashes[followed & bitmap[bitmap_places(hashes)]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(patterns), pa.array(counts.astype(np.int64))], ["pattern", "n"])


def _believed(graph: DataFrame, folder: str, min_seeds: int, min_trust: float, turns: int) -> DataFrame:
    """Strings (value, known) not yet known that the patterns of known ones lead to; ``known`` is a kind or null."""
    spark = graph.sparkSession
    seeds = graph.where("known is not null").groupBy("pattern", F.col("known").alias("as")).agg(F.count("*").alias("seeds"))
    links = graph.join(seeds.where(F.col("seeds") >= min_seeds).drop("seeds"), "pattern")
    links = read_table(spark, write_table(links, f"{folder}/links"))
    certain = F.when(F.col("known") == F.col("as"), 1.0).otherwise(0.0)
    scored = links.withColumn("belief", certain)
    for turn in range(turns):
        trust = scored.groupBy("pattern", "as").agg((F.sum(F.col("n") * F.col("belief")) / F.max("total")).alias("trust"))
        trust = read_table(spark, write_table(trust, f"{folder}/trust{turn}"))
        doubt = F.exp(F.sum(F.log(F.greatest(F.lit(1e-9), 1 - F.col("trust")))))
        belief = links.where("known is null").join(trust, ["pattern", "as"]).groupBy("value", "as").agg((1 - doubt).alias("_b"))
        scored = links.join(belief, ["value", "as"], "left").withColumn(
            "belief", F.greatest(certain, F.coalesce(F.col("_b"), F.lit(0.0)))
        )
    best = F.max_by("as", F.struct("_b", -F.col("as")))
    added = belief.where(F.col("_b") >= min_trust).groupBy("value").agg(best.alias("known"))
    return read_table(spark, write_table(added, f"{folder}/added"))


def find_personal_data(
    docs: DataFrame, *, min_seeds: int = 3, min_trust: float = 0.5, turns: int = 3
) -> DataFrame:
    """Spans of personal data per row: ``doc_id, text_key, spans, found``.

    ``spans`` holds what is found by form, ``found`` what patterns add, both as
    arrays of (kind, start, end); ``text_key`` is a hash of the text. A pattern
    needs ``min_seeds`` different seeds, a string a belief of ``min_trust`` after
    ``turns`` turns of scoring.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "pii")
    texts = docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_key"), F.col("text").cast("string"))
    find = "array<struct<kind:int,start:bigint,end:bigint,value:bigint,pattern:bigint>>"
    rows = texts.mapInArrow(_find, f"doc_id bigint, text_key bigint, spans {_SPANS}, finds {find}")
    rows = read_table(spark, write_table(rows, f"{run}/spans"))

    finds = rows.select("doc_id", "text_key", F.explode("finds").alias("find")).select("doc_id", "text_key", "find.*")
    edges = finds.where("pattern is not null").groupBy("pattern", "value").agg(F.min("kind").alias("kind"), F.count("*").alias("n"))
    # only these can ever have enough seeds and lead to something new
    able = edges.groupBy("pattern").agg(F.count("*").alias("values"), F.min("kind").alias("kind"))
    able = able.where((F.col("values") >= min_seeds) & (F.col("kind") < 0)).select("pattern")
    able = read_table(spark, write_table(able, f"{run}/patterns"))
    bitmap = key_bitmap(able, "pattern")
    totals = texts.select("text").mapInArrow(lambda batches: _count_contexts(bitmap, batches), "pattern bigint, n bigint")
    totals = totals.groupBy("pattern").agg(F.sum("n").alias("total"))
    graph = edges.drop("kind").join(able.join(totals, "pattern"), "pattern")
    graph = read_table(spark, write_table(graph, f"{run}/graph"))

    known = finds.where("kind >= 0").groupBy("value").agg(F.max("kind").alias("known"))
    known = read_table(spark, write_table(known, f"{run}/known0"))
    for generation in count(1):
        added = _believed(graph.join(known, "value", "left"), f"{run}/{generation}", min_seeds, min_trust, turns)
        if added.isEmpty():
            break
        known = read_table(spark, write_table(known.unionByName(added), f"{run}/known{generation}"))
    found = (
        finds.where("kind < 0")
        .join(known, "value")
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set(F.struct(F.col("known").alias("kind"), "start", "end")).alias("found"))
    )
    found = read_table(spark, write_table(found, f"{run}/found"))
    same = (rows["text_key"] == found["text_key"]) & rows["doc_id"].eqNullSafe(found["doc_id"])
    joined = rows.join(found, same, "left")
    return joined.select(
        rows["doc_id"], rows["text_key"], "spans", F.coalesce("found", F.array().cast(_SPANS)).alias("found")
    )


def redact(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` with every span of ``find_personal_data`` replaced by its kind, as in ``<EMAIL>``.

    Overlapping spans are replaced together, under the first one's kind.
    Columns stay as they are; ``n_chars``, where there is one, is counted anew.
    """
    names = docs.columns
    # no name of the documents' own columns starts with this
    mark = "_" * (1 + max(map(len, names)))
    owner, key, listed = f"{mark}id", f"{mark}key", f"{mark}spans"
    marked = spans.select(F.col("doc_id").alias(owner), F.col("text_key").alias(key), F.concat("spans", "found").alias(listed))
    marked = marked.where(F.size(listed) > 0).dropDuplicates([owner, key])

    def masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, found in zip(batch.column("text").to_pylist(), batch.column(listed).to_pylist()):
                parts, at = [], 0
                for span in sorted(found or [], key=lambda s: (s["start"], -s["end"])):
                    if span["start"] >= at:
                        parts += [text[at : span["start"]], f"<{KINDS[span['kind']].upper()}>"]
                    at = max(at, span["end"])
                texts.append(text if text is None or not parts else "".join(parts) + text[at:])
            columns = dict(zip(batch.schema.names, batch.columns)) | {"text": pa.array(texts, pa.string())}
            yield pa.RecordBatch.from_arrays([columns[name] for name in names], names)

    same = F.col("doc_id").cast("bigint").eqNullSafe(F.col(owner)) & (F.xxhash64("text") == F.col(key))
    result = docs.join(marked, same, "left").drop(owner, key).mapInArrow(masked, docs.schema)
    return result.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in names else result


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span by kind, then start, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")


def pii_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, all spans, and a digest of those found by form."""
    found = find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    # a second parameter of the function would be the span's place in the array
    counts = [
        F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("bigint").alias(f"n_{kind}")
        for k, kind in enumerate(KINDS)
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(_listed(F.col("spans")).cast("binary"), 256).alias("base_sha256"),
        _listed(F.concat("spans", "found")).alias("spans"),
        F.size("found").cast("bigint").alias("n_found"),
    )
