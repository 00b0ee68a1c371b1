"""Find groups of near-duplicate texts by an exact Jaccard join of word shingles.

A text's set holds its distinct runs of ``words`` words. Two texts link when
their sets' Jaccard similarity reaches ``percent``; groups are what links
connect. The join loses no link and never lists all pairs of a group:

1. *Screen.* Two similar sets must share several of their least-hashed
   shingles. Texts without enough shared ones there have no partner.
2. *Index.* The remaining sets are ordered rarest shingle first. Similar sets
   must share tokens in an extended prefix of that order. A rare token is
   indexed on its own. Frequent tokens are indexed as combinations of two of
   one class; prefixes are long enough that similar sets without a common rare
   token share such a combination. Texts that merely share common passages
   therefore rarely meet.
3. *Verify.* Texts joined by index entries form a neighbourhood, in which the
   exact overlaps are counted. A text is compared with the others until all
   pairs not yet compared already are in one group. A neighbourhood too large
   for one task is split into blocks. Each is verified together with a few texts
   that all blocks get, which joins a large family into one group at once; only
   the texts outside that group then meet all other blocks.

Exact copies are one node throughout, so a much copied text costs no more than
another.

Defined results: a text with fewer than ``words`` words has its whole sequence
as its only shingle; one without words is empty and links with nothing. Rows
without an id get a null group. Rows that repeat an id are one node, which has
the links of all its texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.llm.bitmaps import flagged_rows, key_bitmap, rows_of_keys
from streamtables.llm.components import connected_components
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

FREQUENT = 64
BLOCK_TOKENS = 1_500_000
# Texts of a split neighbourhood that every block gets, about.
PIVOTS = 16
# Up to here a token's exact frequency counts; all more frequent ones rank equal.
_COUNTED = 1_024
_SALT = np.uint64(0xD6E8FEB86659FD93)
# Screen and index sort and send tokens by their last 40 bits. Different shingles that
# agree in these only make texts meet that need not; the overlaps are counted in full tokens.
_SHORT = (1 << 40) - 1


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text in ascending order, one after another, and each text's number."""
    data, offsets = text_bytes(texts)
    data = lower_ascii(data)
    starts, ends, owner = word_spans(data, offsets)
    hashes = span_hashes(data, starts, ends)
    shingles, at = window_hashes(hashes, owner, words)
    first = np.searchsorted(owner, np.arange(len(texts) + 1))
    bounds = np.searchsorted(owner[at], np.arange(len(texts) + 1))
    counts = np.diff(first)
    sets = []
    for row in range(len(texts)):
        if counts[row] >= words:
            sets.append(np.unique(shingles[bounds[row] : bounds[row + 1]]))
        elif counts[row]:
            own = hashes[first[row] : first[row + 1]]
            whole, _ = window_hashes(own, np.zeros(len(own), dtype=np.int64), len(own))
            sets.append(mix(whole ^ (_SALT + np.uint64(len(own)))))
        else:
            sets.append(hashes[:0])
    sizes = np.fromiter(map(len, sets), dtype=np.int64, count=len(sets))
    return (np.concatenate(sets) if sets else hashes[:0]), sizes


def least_overlap(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Shingles that a set of ``size`` shares at least with any similar one."""
    return -(-size * percent // 100)


def _screened(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """How many of their least-hashed shingles similar sets of this size share at least."""
    return 1 + size * (100 - percent) // 100 // 3


def _levels(size: np.ndarray, percent: int) -> np.ndarray:
    """Size levels so coarse that similar sets are on the same or on neighbouring ones."""
    return np.floor(np.log(np.maximum(size, 1)) / -math.log(percent / 100) + 1e-9).astype(np.int64)


def _classes(level: np.ndarray, percent: int) -> np.ndarray:
    """Number of token classes for sets on a level, about a tenth of their size."""
    return np.maximum(1, (0.1 * (100 / percent) ** level).astype(np.int64))


def _slices(sizes: np.ndarray) -> Iterator[tuple[int, int, int]]:
    ends = np.cumsum(sizes)
    yield from zip(range(len(sizes)), (ends - sizes).tolist(), ends.tolist())


def _batch(columns: dict[str, np.ndarray | pa.Array]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(
        {k: v.view(np.int64) if isinstance(v, np.ndarray) and v.dtype == np.uint64 else v for k, v in columns.items()}
    )


def _digests(texts: DataFrame, words: int, percent: int, smallest: int) -> DataFrame:
    """Size and 128-bit digest of every row's set, and the set's least-hashed shingles for the screen.

    Equal sets have equal digests. Sets below ``smallest`` are not screened. Everything
    that is asked of all texts comes from this one pass over them."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                tokens, sizes = shingle_sets(block.column("text"), words)
                ends = np.cumsum(sizes)
                sums = []
                for scrambled in (mix(tokens), mix(tokens ^ _SALT)):
                    total = np.zeros(len(tokens) + 1, dtype=np.uint64)
                    np.cumsum(scrambled, out=total[1:])
                    sums.append(total[ends] - total[ends - sizes])
                length = sizes - least_overlap(sizes, percent) + _screened(sizes, percent)
                length[sizes < smallest] = 0
                offsets = np.append(0, np.cumsum(length))
                at = np.repeat(ends - sizes - offsets[:-1], length) + np.arange(offsets[-1])
                least = pa.array((tokens[at] & np.uint64(_SHORT)).view(np.int64))
                lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), least)
                yield _batch({"doc_id": block.column("doc_id"), "size": sizes, "d1": sums[0], "d2": sums[1], "least": lists})

    return texts.mapInArrow(digests, "doc_id bigint, size bigint, d1 bigint, d2 bigint, least array<bigint>")


def _full_sets(texts: DataFrame, words: int) -> DataFrame:
    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                tokens, sizes = shingle_sets(block.column("text"), words)
                offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
                lists = pa.ListArray.from_arrays(offsets, pa.array(tokens.view(np.int64)))
                yield _batch({"doc_id": block.column("doc_id"), "size": sizes, "tokens": lists})

    return texts.mapInArrow(full, "doc_id bigint, size bigint, tokens array<bigint>")


def _shared_tokens(tokens: DataFrame, most: int, percent: int = 0) -> DataFrame:
    """Rows (token, doc_id, size) whose token other rows have too, with its frequency ``n``.

    Similar sets are of similar size, so a row goes if all others of its token have
    less than ``percent`` of its size, or it of theirs. The rows next to it by size
    tell that; those at the edge of a batch stay.

    Rows are ordered by token, size and text, so a token of very many texts
    spreads over tasks. ``n`` is at most ``most + 1``, which also stands for the
    first and last token of a task, whose other rows may be in the next one: every
    row of a token has the same ``n``, and no token of two similar sets is missed.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, first, passed = None, True, None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            token = table.column("token").to_numpy()
            begins = np.flatnonzero(np.concatenate([[True], token[1:] != token[:-1]]))
            lengths = np.diff(np.append(begins, len(token)))
            if first or token[0] == passed:
                lengths[0] = max(lengths[0], most + 1)
            open_run, last = int(begins[-1]), int(token[-1])
            whole = len(token) if lengths[-1] > most else open_run
            first = first and last == token[0]
            passed = last if whole > open_run else None
            held = table.slice(whole).to_batches()[0] if whole < len(token) else None
            yield from kept(table.slice(0, whole), np.repeat(np.minimum(lengths, most + 1), np.diff(np.append(begins, len(token))))[:whole])
        if held is not None:
            yield from kept(pa.Table.from_batches([held]), np.full(held.num_rows, most + 1))

    def kept(table: pa.Table, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        token, size = table.column("token").to_numpy(), table.column("size").to_numpy()
        close = (token[1:] == token[:-1]) & (100 * size[:-1] >= percent * size[1:])
        near = np.append(True, close) | np.append(close, True)
        yield from table.append_column("n", pa.array(n.astype(np.int64))).filter(pa.array(near & (n > 1))).to_batches()

    ordered = tokens.repartitionByRange("token", "size", "doc_id").sortWithinPartitions("token", "size")
    return ordered.mapInArrow(counted, "token bigint, doc_id bigint, size bigint, n bigint")


def _signatures(counted: DataFrame, percent: int, frequent: int) -> DataFrame:
    """Index entries of each set, from its size and its shared tokens with their frequencies."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            levels = _levels(sizes, percent)
            now, above = _classes(levels, percent), _classes(levels + 1, percent)
            lists = batch.column("shared")
            values = lists.flatten()
            counts = values.field("n").to_numpy()
            tokens = values.field("token").to_numpy().view(np.uint64)
            owners, found = [], []
            for row, start, end in _slices(lists.value_lengths().to_numpy()):
                size, alone = int(sizes[row]), int(sizes[row]) - (end - start)
                length = size - least_overlap(size, percent) + int(above[row]) + 1 - alone
                if length <= 0:
                    continue
                order = np.lexsort((tokens[start:end], counts[start:end]))[:length] + start
                rare = counts[order] <= frequent
                own = [mix(tokens[order[rare]])]
                common = tokens[order[~rare]]
                for level, classes in ((levels[row], now[row]), (levels[row] + 1, above[row])):
                    kind = common % np.uint64(classes)
                    arranged = np.lexsort((common, kind))
                    kind, sorted_tokens = kind[arranged], common[arranged]
                    for apart in range(1, len(common)):
                        same = kind[apart:] == kind[:-apart]
                        if not same.any():
                            break
                        pair = mix(sorted_tokens[:-apart][same]) + sorted_tokens[apart:][same]
                        own.append(mix(pair ^ mix(np.array([level + 1], dtype=np.uint64))))
                found.append(np.concatenate(own))
                owners.append(np.full(len(found[-1]), row))
            if found:
                ids = batch.column("doc_id").take(pa.array(np.concatenate(owners)))
                yield _batch({"entry": np.concatenate(found), "doc_id": ids})

    return counted.mapInArrow(entries, "entry bigint, doc_id bigint")


def link_groups(sets: list[np.ndarray], percent: int, joined: np.ndarray | None = None) -> np.ndarray:
    """The smallest index that links connect each set with, by exact overlaps.

    ``joined`` flags sets that are known to be in one group.

    A set is compared with all others at once through the positions of its
    shingles. Sets of the largest group are left for last: once every set that
    is still to be compared lies in one group, no comparison can change it.
    """
    count = len(sets)
    sizes = np.fromiter(map(len, sets), dtype=np.int64, count=count)
    tokens = np.concatenate(sets)
    owner = np.repeat(np.arange(count), sizes)
    order = np.argsort(tokens, kind="stable")
    ordered, holders = tokens[order], owner[order]
    new = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else order
    run = np.diff(np.append(new, len(ordered)))
    rank = np.empty(len(tokens), dtype=np.int64)
    rank[order] = np.repeat(np.arange(len(new)), run)
    begins = np.cumsum(sizes) - sizes
    group = np.arange(count)
    if joined is not None and joined.any():
        group[joined] = np.flatnonzero(joined)[0]
    waiting = np.ones(count, dtype=bool)
    while True:
        left = np.flatnonzero(waiting)
        if not len(left):
            return group
        names, members = np.unique(group[left], return_counts=True)
        if len(names) == 1:
            return group
        outside = left[group[left] != names[members.argmax()]] if members.max() > 1 else left
        one = int(outside[0])
        waiting[one] = False
        shared = rank[begins[one] : begins[one] + sizes[one]]
        shared = shared[run[shared] > 1]
        lengths = run[shared]
        ends = np.cumsum(lengths)
        at = np.repeat(new[shared] - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)
        overlap = np.bincount(holders[at], minlength=count)
        similar = 100 * overlap >= percent * (sizes + sizes[one] - overlap)
        similar[one] = True
        linked = np.unique(group[similar])
        if len(linked) > 1:
            group[np.isin(group, linked)] = linked[0]


def _verified(blocks: DataFrame, percent: int) -> DataFrame:
    """Links that connect the groups within each block (place, one, two) of sets."""

    def links(rows: list[tuple[int, bool, np.ndarray]]) -> pa.RecordBatch:
        ids, joined, sets = zip(*rows)
        group = link_groups(list(sets), percent, np.array(joined))
        own = np.array(ids, dtype=np.int64)
        found = np.flatnonzero(group != np.arange(len(group)))
        return _batch({"a": own[found], "b": own[group[found]]})

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows = None, []
        for batch in batches:
            lists = batch.column("tokens")
            values = lists.flatten().to_numpy()
            keys = zip(*(batch.column(name).to_pylist() for name in ("place", "one", "two")))
            named = zip(batch.column("doc_id").to_pylist(), batch.column("joined").to_pylist())
            for (_, start, end), now, (doc_id, joined) in zip(_slices(lists.value_lengths().to_numpy()), keys, named):
                if now != key:
                    if len(rows) > 1:
                        yield links(rows)
                    key, rows = now, []
                rows.append((doc_id, joined, values[start:end].copy()))
        if len(rows) > 1:
            yield links(rows)

    key = ["place", "one", "two"]
    sets = blocks.select(*key, "doc_id", "joined", "tokens")
    return sets.repartition(*key).sortWithinPartitions(*key).mapInArrow(verify, "a bigint, b bigint")


def _blocks(sets: DataFrame, block_tokens: int, name: str) -> DataFrame:
    """Per place, how many blocks (column ``name``) its sets need, and its number of sets."""
    needed = F.ceil(F.sum("size") / block_tokens).cast("int")
    return sets.groupBy("place").agg(needed.alias(name), F.count("*").alias("members"))


def _links(sets: DataFrame, places: DataFrame, percent: int, block_tokens: int, folder: str) -> DataFrame:
    """Links that connect similar sets (doc_id, size, tokens) of each place (doc_id, place).

    Blocks are dealt by size alone, so that the tokens travel once, to their block."""
    spark = sets.sparkSession
    placed = read_table(spark, write_table(sets.select("doc_id", "size").join(places, "doc_id"), f"{folder}/placed"))
    tokens = flagged_rows(sets.select("doc_id", "tokens"), key_bitmap(placed, "doc_id"), "doc_id")
    blocks = _blocks(placed, block_tokens, "blocks")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    pivot = (F.col("blocks") > 1) & (F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.col("members")) < PIVOTS)
    everywhere = F.when(pivot, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(own))
    dealt = placed.join(blocks, "place").select("*", F.explode(everywhere).alias("one"), F.lit(0).alias("two"), F.lit(False).alias("joined"))
    dealt = read_table(spark, write_table(dealt, f"{folder}/dealt"))
    links = read_table(spark, write_table(_verified(tokens.join(dealt, "doc_id"), percent), f"{folder}/links"))
    split = blocks.where("blocks > 1").drop("members")
    if split.isEmpty():
        return links

    # the largest group of each split place is done; the others meet all blocks
    large = tokens.join(placed.join(split, "place"), "doc_id").withColumn("own", own)
    groups = connected_components(links).withColumnRenamed("node", "doc_id")
    grouped = large.select("place", "doc_id").join(groups, "doc_id", "left")
    grouped = grouped.select("place", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    largest = grouped.groupBy("place", "component").agg(F.count("*").alias("n"))
    largest = largest.groupBy("place").agg(F.max_by("component", F.struct("n", "component")).alias("largest"))
    known = grouped.join(largest, "place").select("doc_id", (F.col("component") == F.col("largest")).alias("joined"))
    large = read_table(spark, write_table(large.join(known, "doc_id"), f"{folder}/large"))
    others = large.where("not joined")
    rest = _blocks(others, block_tokens, "rest").drop("members")
    inside = large.where("joined").join(rest, "place")
    inside = inside.select("*", F.col("own").alias("one"), F.explode(F.sequence(F.lit(0), F.col("rest") - 1)).alias("two"))
    others = others.join(rest, "place").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("rest")).cast("int"))
    with_inside = others.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("one"), F.col("part").alias("two"))
    each = others.select("*", F.explode(F.sequence(F.lit(0), F.col("rest") - 1)).alias("each"))
    among = each.select(*others.columns, (-1 - F.least("part", "each")).alias("one"), F.greatest("part", "each").alias("two"))
    columns = ["place", "one", "two", "doc_id", "joined", "tokens"]
    return links.union(_verified(inside.select(columns).union(with_inside.select(columns)).union(among.select(columns)), percent))


def near_duplicate_groups(
    docs: DataFrame, *, words: int = 5, percent: int = 80, frequent: int = FREQUENT, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """``doc_id, n_shingles, component_id`` per row of ``docs`` (doc_id, text).

    The component is the smallest id that links reach. A token in more than
    ``frequent`` candidate sets is indexed in combinations; ``block_tokens``
    bounds the shingles that one verification holds.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "near_duplicates")

    def kept(frame: DataFrame, name: str) -> DataFrame:
        return read_table(spark, write_table(frame, f"{run}/{name}"))

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    named = texts.where("doc_id is not null")
    # below this size, sets that differ cannot be similar
    smallest = next(n for n in range(1, 101) if 100 * n >= percent * (n + 1))
    digests = kept(_digests(texts, words, percent, smallest), "digests")
    same_set = ["size", "d1", "d2"]
    copies = digests.where("size > 0 and doc_id is not null").groupBy(*same_set).agg(F.min("doc_id").alias("first_id"))
    copies = kept(copies, "copies")

    least = digests.where("doc_id is not null").select(F.explode("least").alias("token"), "doc_id", "size")
    shared = _shared_tokens(least, 1, percent).groupBy("doc_id").agg(F.count("*").alias("n"))
    firsts = copies.where(F.col("size") >= smallest).groupBy(F.col("first_id").alias("doc_id"))
    firsts = firsts.agg(F.min("size").alias("size"))
    smaller = f"((size * {percent} + 99) div 100)"  # the smallest similar set
    enough = F.col("n") >= F.expr(f"1 + {smaller} * {100 - percent} div 100 div 3")
    candidates = kept(shared.join(firsts, "doc_id").where(enough).select("doc_id"), "candidates")

    sets = kept(_full_sets(rows_of_keys(named, candidates, "doc_id"), words).where(F.col("size") >= smallest), "sets")
    members = sets.select(F.explode("tokens").alias("token"), "doc_id", "size")
    members = members.withColumn("token", F.col("token").bitwiseAND(_SHORT))
    ranked = _shared_tokens(members, _COUNTED, percent).groupBy("doc_id", "size")
    entries = kept(
        _signatures(ranked.agg(F.collect_list(F.struct("n", "token")).alias("shared")), percent, frequent), "entries"
    )
    heads = entries.groupBy("entry").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("top")).where("b < top")
    met = entries.join(heads, "entry").select(F.col("doc_id").alias("a"), "b").distinct()
    places = connected_components(met).withColumnRenamed("node", "doc_id").withColumnRenamed("component", "place")

    groups = connected_components(_links(sets, places, percent, block_tokens, run))

    first = F.coalesce("component", "first_id")
    copies = copies.join(groups, copies["first_id"] == groups["node"], "left").select(*same_set, first.alias("group_id"))
    result = digests.join(copies, same_set, "left")
    return result.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("group_id", "doc_id")).alias("component_id"),
    )


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles overlap by 85 % or more."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"), words=4, percent=85)
