"""Toxicity from a weighted lexicon, matched by Aho-Corasick over folded text.

Folding lower-cases a text and undoes common disguises: letters of other
scripts that look Latin, and digits or signs that stand for letters. Terms are
whole words or word stems; each carries a weight, the log odds of meeting it
in a toxic text. Exception phrases cancel the terms inside them. The weights
found in a text are summed and divided by a slowly growing function of its
length, and a logistic curve turns that rate into a score between 0 and 1.

Terms, weights, exceptions and curve are learned from labelled texts. Fitting
reads a bounded random sample of them (``max_texts``); scoring reads every
whole text.

Defined results: a null or empty text has no terms and scores like any text
without one. A row is scored on its own, so repeated rows score alike. Without
labelled texts of both kinds the lexicon is empty and every score is the same.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.llm.workspace import new_run_dir
from streamtables.llm.textarrays import span_hashes, text_blocks, text_bytes, window_hashes, word_spans
from streamtables.sinks.tables import read_table, write_table

# Letters of other scripts and signs that are read as a Latin letter.
LOOKALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s",
    "ԁ": "d", "һ": "h", "ӏ": "l", "ո": "n", "ս": "u", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v",
    "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i", "м": "m", "т": "t", "к": "k", "в": "b",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
}
_FULL_WIDTH = {chr(0xFF01 + k): chr(0x21 + k) for k in range(94)}
_FOLD = str.maketrans(LOOKALIKES | {wide: LOOKALIKES.get(plain, plain) for wide, plain in _FULL_WIDTH.items()})
_WORD = re.compile(r"[^\W_]+")
_LAST_WORD = re.compile(r"[^\W_]+ $")
_NEXT_WORD = re.compile(r"[^\W_]* [^\W_]+")
STEM_LENGTHS = (4, 5, 6, 7)
_BLOCK = 1 << 16


def fold(text: str | None) -> str:
    """Lower case with look-alike letters, digits and full-width forms as plain letters."""
    return (text or "").lower().translate(_FOLD)


@dataclass
class Lexicon:
    """Weighted terms (a trailing ``*`` marks a stem), exception phrases and the score's curve."""

    weights: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    slope: float = 1.0
    intercept: float = -1.0
    _automaton: ahocorasick.Automaton | None = field(default=None, repr=False, compare=False)

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_automaton": None}

    def _matcher(self) -> ahocorasick.Automaton:
        if self._automaton is None:
            made = ahocorasick.Automaton()
            for term, weight in self.weights.items():
                word = term.rstrip("*")
                known = made.get(word, (word, None, None))
                made.add_word(word, (word, known[1], weight) if term.endswith("*") else (word, weight, known[2]))
            for phrase in self.exceptions:
                if phrase not in made:
                    made.add_word(phrase, (phrase, None, None))
            if len(made):
                made.make_automaton()
            self._automaton = made
        return self._automaton

    def matches(self, folded: str) -> list[tuple[int, int, float]]:
        """Start, end and weight of every term in a folded text, the longest at each start."""
        matcher = self._matcher()
        if not len(matcher):
            return []
        found: dict[int, tuple[int, float]] = {}
        excepted = []
        for last, (word, whole, stem) in matcher.iter(folded):
            start, end = last + 1 - len(word), last + 1
            if start and folded[start - 1].isalnum():
                continue
            closed = end == len(folded) or not folded[end].isalnum()
            if closed and word in self.exceptions:
                excepted.append((start, end))
            weight = whole if closed and whole is not None else stem
            if weight is not None and end > found.get(start, (0, 0.0))[0]:
                found[start] = (end, weight)
        return [
            (start, end, weight)
            for start, (end, weight) in sorted(found.items())
            if not any(a <= start and end <= b for a, b in excepted)
        ]

    def rate(self, text: str | None) -> float:
        """Summed weights over the logarithm of the text's length."""
        folded = fold(text)
        total = sum(weight for _, _, weight in self.matches(folded))
        return total / math.log(math.e + len(folded) / 100.0)

    def score(self, text: str | None) -> float:
        z = self.slope * math.log1p(self.rate(text)) + self.intercept
        return 1.0 / (1.0 + math.exp(-max(-50.0, min(50.0, z))))


def _families(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the least hash of a text's five-word windows, which most of its near copies share."""
    for batch in batches:
        for block in text_blocks(batch):
            data, offsets = text_bytes(block.column("text"))
            starts, ends, owner = word_spans(data, offsets)
            windows, at = window_hashes(span_hashes(data, starts, ends), owner, 5)
            least = span_hashes(data, offsets[:-1], offsets[1:])  # shorter texts are told apart as a whole
            if len(at):
                first = np.flatnonzero(np.diff(owner[at], prepend=-1))
                least[owner[at[first]]] = np.minimum.reduceat(windows, first)
            yield block.append_column("family", pa.array(least.view(np.int64)))


def _candidate_terms(text: str | None) -> set[str]:
    words = set(_WORD.findall(fold(text)))
    stems = {f"{word[:n]}*" for word in words for n in STEM_LENGTHS if len(word) > n}
    return {word for word in words if 3 <= len(word) <= 40} | stems


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            counts[toxic].update(_candidate_terms(text))
    terms = list(counts[0].keys() | counts[1].keys())
    for at in range(0, len(terms), _BLOCK):
        part = terms[at : at + _BLOCK]
        yield pa.RecordBatch.from_pydict(
            {
                "term": pa.array(part, pa.string()),
                "toxic": pa.array([counts[1][t] for t in part], pa.int64()),
                "clean": pa.array([counts[0][t] for t in part], pa.int64()),
            }
        )


def _shortest_stems(weights: dict[str, float]) -> dict[str, float]:
    """Leaves out terms that a kept stem covers with at least nearly their weight."""
    kept: dict[str, float] = {}
    for term in sorted(weights, key=lambda t: (len(t.rstrip("*")), not t.endswith("*"), t)):
        word = term.rstrip("*")
        covers = (kept.get(f"{word[:n]}*") for n in STEM_LENGTHS if n <= len(word))
        if not any(weight is not None and weight >= weights[term] - 1.5 for weight in covers):
            kept[term] = weights[term]
    return kept


def _exception_counts(lexicon: Lexicon, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            folded = fold(text)
            phrases = set()
            for start, end, _ in lexicon.matches(folded):
                spaced = folded[max(0, start - 1) : start] == " "
                before = _LAST_WORD.search(folded, folded.rfind(" ", 0, start - 1) + 1, start) if spaced else None
                after = _NEXT_WORD.match(folded, end)
                if before:
                    phrases.add(before[0] + folded[start:end])
                if after:
                    phrases.add(folded[start:end] + after[0])
            counts[toxic].update(phrases)
    rows = list(counts[0])
    yield pa.RecordBatch.from_pydict(
        {
            "term": pa.array(rows, pa.string()),
            "toxic": pa.array([counts[1][t] for t in rows], pa.int64()),
            "clean": pa.array([counts[0][t] for t in rows], pa.int64()),
        }
    )


def _rates(lexicon: Lexicon, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rates = [lexicon.rate(text) for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array(rates, pa.float64()), batch.column("toxic")], ["rate", "toxic"])


def _fit_curve(rate: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a lightly regularised logistic regression on the logarithm of the rate."""
    x = np.column_stack([np.log1p(rate), np.ones(len(rate))])
    beta = np.zeros(2)
    ridge = np.diag([1e-2, 1e-2])
    for _ in range(50):
        p = 1.0 / (1.0 + np.exp(-np.clip(x @ beta, -50, 50)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (toxic - p) - ridge @ beta)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def fit_lexicon(
    texts: DataFrame,
    labels: DataFrame,
    *,
    max_texts: int = 10_000,
    max_terms: int = 5_000,
    min_texts: int = 8,
    min_log_odds: float = 2.5,
) -> Lexicon:
    """Learn a lexicon from ``texts`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    At most ``max_texts`` labelled texts are read, chosen by a hash of their id,
    and one of each family of near copies is learned from, since the words of a
    much copied text would pass for evidence. A term needs ``min_texts`` of them and odds of ``exp(min_log_odds)``, and the
    ``max_terms`` strongest are kept. These bounds limit the model alone.
    """
    spark = texts.sparkSession
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_texts)
    )
    run = new_run_dir(spark, "toxicity")
    sample = texts.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    sample = sample.mapInArrow(_families, "text string, toxic int, family bigint").dropDuplicates(["family", "toxic"])
    sample = read_table(spark, write_table(sample, f"{run}/sample"))
    size = {row["toxic"]: row["n"] for row in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = size.get(1, 0), size.get(0, 0)
    if not toxic or not clean:
        return Lexicon({})
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1.0)) - F.log((F.col("clean") + 0.5) / (clean + 1.0))
    counted = sample.mapInArrow(_count_terms, "term string, toxic bigint, clean bigint").groupBy("term")
    terms = (
        counted.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(F.col("toxic") >= min_texts)
        .select("term", odds.alias("weight"))
        .where(F.col("weight") >= min_log_odds)
        .orderBy(F.desc("weight"), "term")
        .limit(max_terms)
    )
    lexicon = Lexicon(_shortest_stems({row["term"]: row["weight"] for row in terms.collect()}))
    phrases = (
        sample.mapInArrow(lambda rows: _exception_counts(lexicon, rows), "term string, toxic bigint, clean bigint")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("clean") >= min_texts) & (odds < 0))
        .orderBy(F.desc("clean"), "term")
        .limit(max_terms)
    )
    lexicon = Lexicon(lexicon.weights, frozenset(row["term"] for row in phrases.collect()))
    rates = sample.mapInArrow(lambda rows: _rates(lexicon, rows), "rate double, toxic int").collect()
    lexicon.slope, lexicon.intercept = _fit_curve(
        np.array([row["rate"] for row in rates]), np.array([row["toxic"] for row in rates], dtype=float)
    )
    return lexicon


def score_toxicity(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Each row's ``doc_id`` with ``score``, the likelihood that its whole text is toxic."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [lexicon.score(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return texts.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(scored, "doc_id bigint, score double")


def drop_toxic(docs: DataFrame, lexicon: Lexicon, *, threshold: float = 0.5) -> DataFrame:
    """Rows of ``docs``, with all columns, whose text scores below ``threshold``."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [lexicon.score(text) for text in batch.column("text").to_pylist()]
            yield batch.filter(pa.array([score < threshold for score in scores], pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the ids that no label is learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document: ``doc_id, held_out, score, predicted`` (1 from a score of 0.5)."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out())
    scores = score_toxicity(documents, fit_lexicon(documents, labels))
    return scores.select(
        "doc_id",
        F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
