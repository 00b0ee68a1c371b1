"""Remove byte strings that occur more than once in a corpus, by suffix arrays.

Every byte covered by a string of ``length`` bytes that also starts anywhere
else, in the same text or another, is removed. Matches never cross texts.

A string's *anchor* is the least hash among its runs of ``_GRAM`` bytes, so
equal strings have equal anchors wherever they stand. Start positions with one
anchor form stretches, and only stretches whose anchor occurs more than once
are looked at further. They are brought together by anchor into shards of
bounded size. Each shard sorts the suffixes of its distinct stretches
(Larsson-Sadakane refinement: groups of equal prefixes are split by the ranks
found so far, the compared length doubling each time) and takes the common
prefixes of neighbours in that order (Kasai's method, many stretches in step).
A start repeats if a neighbour shares ``length`` bytes or its stretch occurs
more than once.

An anchor with very many stretches is dealt over several shards. What is
unique within one of these may still occur in another, so such shards pass on
fingerprints of their strings, which are merged by binary search in sorted
order.

Defined results: a null or empty text stays empty; a text shorter than
``length`` stays whole; both copies of a repeated row lose what they share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.llm.bitmaps import flagged_rows, key_bitmap
from streamtables.llm.textarrays import mix, text_blocks, text_bytes
from streamtables.llm.workspace import new_run_dir
from streamtables.sinks.tables import read_table, write_table

REPEAT_BYTES = 200
ANCHOR_STRETCHES = 4_096
SHARD_BYTES = 256 << 10
_GRAM = 32
_PLACE_BITS = 22
_LONGEST = 512
_LANE = 256
_STARTS = "array<struct<first:int,last:int>>"


def _rolling(data: np.ndarray, width: int, base: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """A hash of every run of ``width`` bytes, built from runs of half the length."""
    total, size, factor = data.astype(np.uint64) + np.uint64(1), 1, base
    result, done = None, 0
    while True:
        if width & size:
            if result is None:
                result = total
            else:
                n = len(data) - (done + size) + 1
                result = result[:n] * np.uint64(factor) + total[done : done + n]
            done += size
        if done == width:
            return mix(result[: max(0, len(data) - width + 1)])
        total = total[:-size] * np.uint64(factor) + total[size:]
        size, factor = 2 * size, factor * factor % (1 << 64)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


def anchor_stretches(texts: pa.Array, length: int) -> tuple[np.ndarray, ...]:
    """Text number, first and last start, and anchor of every stretch of starts with one anchor.

    The last array counts the anchor: 1, or 2 where the stretch holds it in
    several places, as in a text of one repeated word. A stretch is cut after
    ``_LONGEST`` starts.
    """
    data, offsets = text_bytes(texts)
    none = np.zeros(0, dtype=np.int64)
    if len(data) < length:
        return none, none, none, none, none
    # the low bits hold the place of a hash, so that the least one also tells where it stands
    low = np.uint64((1 << _PLACE_BITS) - 1)
    hashes = _rolling(data, _GRAM)
    placed = _least((hashes & ~low) | (np.arange(len(hashes), dtype=np.uint64) & low), length - _GRAM + 1)
    anchors = placed >> np.uint64(_PLACE_BITS)
    starts = np.arange(len(anchors))
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))[: len(anchors)]
    valid = starts + length <= offsets[owner + 1]
    begins = valid.copy()
    begins[1:] &= ~(valid[:-1] & (owner[1:] == owner[:-1]) & (anchors[1:] == anchors[:-1]))
    ends = valid.copy()
    ends[:-1] &= begins[1:] | ~valid[1:]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    moves = np.concatenate([[0], np.cumsum(placed[1:] != placed[:-1])])
    times = 1 + (moves[last] > moves[first])
    parts = (last - first) // _LONGEST + 1
    step = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    first, last = np.repeat(first, parts) + step * _LONGEST, np.repeat(last, parts)
    last = np.minimum(last, first + _LONGEST - 1)
    own = owner[first]
    return own, first - offsets[own], last - offsets[own], anchors[first].view(np.int64), np.repeat(times, parts)


def suffix_order(symbols: np.ndarray, closing: np.ndarray) -> np.ndarray:
    """Ranks of all suffixes; ``symbols`` are bytes plus one, with a 0 at the end of each string.

    ``closing`` gives the position of the 0 that ends each position's string;
    suffixes that are equal up to it are ordered by it.
    """
    count = len(symbols)
    key = np.zeros(count, dtype=np.int64)
    reach = closing - np.arange(count)
    padded = np.concatenate([symbols.astype(np.int64), np.zeros(7, dtype=np.int64)])
    for k in range(7):
        key = (key << 9) | np.where(reach >= k, padded[k : k + count], 0)
    order = np.argsort(key).astype(np.int32)
    rank = np.empty(count, dtype=np.int32)
    key = key[order]
    new = np.concatenate([[True], key[1:] != key[:-1]])
    head = np.maximum.accumulate(np.where(new, np.arange(count, dtype=np.int32), 0))
    rank[order] = head
    size = np.diff(np.append(np.flatnonzero(new), count))
    unsorted = order[np.repeat(size, size) > 1]
    width = 7
    while len(unsorted):
        ahead = unsorted + width
        inside = ahead <= closing[unsorted]
        second = np.where(inside, rank[np.minimum(ahead, count - 1)], closing[unsorted])
        pair = rank[unsorted] * np.int64(count) + second
        arranged = np.argsort(pair)
        unsorted, pair = unsorted[arranged], pair[arranged]
        group = rank[unsorted]
        starts = np.concatenate([[True], group[1:] != group[:-1]])
        new = np.concatenate([[True], pair[1:] != pair[:-1]])
        at = np.arange(len(unsorted), dtype=np.int32)
        base = np.maximum.accumulate(np.where(starts, at, 0))
        head = np.maximum.accumulate(np.where(new, at, 0))
        rank[unsorted] = group + head - base
        size = np.diff(np.append(np.flatnonzero(new), len(unsorted)))
        unsorted = unsorted[np.repeat(size, size) > 1]
        width *= 2
    return rank


def common_prefixes(symbols: np.ndarray, rank: np.ndarray, longest: int) -> np.ndarray:
    """For each position, the bytes its suffix shares with the one before it in suffix order, up to ``longest``.

    From one position to the next the shared length drops by one at most, so a
    comparison goes on where the last one ended. Lanes of consecutive positions
    make one comparison each at a time.
    """
    count = len(symbols)
    order = np.empty(count, dtype=np.int32)
    order[rank] = np.arange(count, dtype=np.int32)
    before = np.where(rank > 0, order[rank - 1], -1)
    shared = np.zeros(count, dtype=np.int32)
    at = np.arange(0, count, _LANE)
    stop = np.minimum(at + _LANE, count)
    length = np.zeros(len(at), dtype=np.int64)
    while len(at):
        other = before[at]
        symbol = symbols[np.minimum(at + length, count - 1)]
        same = (other >= 0) & (length < longest) & (symbol > 0) & (symbol == symbols[other + length])
        length += same
        over = ~same
        shared[at[over]] = length[over]
        at[over] += 1
        length[over] = np.maximum(length[over] - 1, 0)
        going = at < stop
        if not going.all():
            at, stop, length = at[going], stop[going], length[going]
    return shared


def repeated_starts(stretches: list[bytes], copies: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Whether the string at each start of the distinct ``stretches`` occurs again, and where each stretch's starts begin.

    ``copies`` counts how often each stretch occurs.
    """
    sizes = np.fromiter(map(len, stretches), dtype=np.int64, count=len(stretches)) + 1
    ends = np.cumsum(sizes)
    symbols = np.frombuffer(b"\0".join(stretches) + b"\0", dtype=np.uint8).astype(np.int16) + 1
    symbols[ends - 1] = 0
    closing = np.repeat(ends - 1, sizes)
    rank = suffix_order(symbols, closing)
    by_rank = np.zeros(len(symbols) + 1, dtype=np.int32)
    by_rank[rank] = common_prefixes(symbols, rank, length)
    repeated = (by_rank[rank] >= length) | (by_rank[rank + 1] >= length) | np.repeat(copies > 1, sizes)
    starts = np.arange(len(symbols)) + length <= closing
    return repeated[starts], np.concatenate([[0], np.cumsum(sizes - length)])


def _flag_runs(flags: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Part number, first and last place of every run of set flags; runs end at the parts' ``bounds``."""
    cut = np.zeros(len(flags) + 1, dtype=bool)
    cut[bounds] = True
    set_before = np.concatenate([[False], flags[:-1]])
    set_after = np.concatenate([flags[1:], [False]])
    first = np.flatnonzero(flags & (~set_before | cut[:-1]))
    last = np.flatnonzero(flags & (~set_after | cut[1:]))
    part = np.searchsorted(bounds, first, side="right") - 1
    return part, first - bounds[part], last - bounds[part]


def _stretch_rows(texts: DataFrame, length: int) -> DataFrame:
    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                own, first, last, anchor, times = anchor_stretches(block.column("text"), length)
                columns = [pa.array(anchor), block.column("row_id").take(pa.array(own))]
                columns += [pa.array(values.astype(np.int32)) for values in (first, last, times)]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "row_id", "first", "last", "times"])

    return texts.mapInArrow(stretches, "anchor bigint, row_id bigint, first int, last int, times int")


def _cut_stretches(texts: DataFrame, length: int) -> DataFrame:
    """The bytes of each listed stretch, with the strings that begin at its last start."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                data, offsets = text_bytes(block.column("text"))
                lists = block.column("stretches")
                owner = np.repeat(np.arange(block.num_rows), lists.value_lengths().to_numpy())
                found = lists.flatten()
                first = found.field("first").to_numpy()
                begins = offsets[owner] + first
                sizes = found.field("last").to_numpy() - first + length
                whole = data.tobytes()
                bodies = [whole[a : a + n] for a, n in zip(begins.tolist(), sizes.tolist())]
                for at in range(0, len(bodies), 20_000):
                    part = slice(at, at + 20_000)
                    columns = [found.field(name)[part] for name in ("anchor", "n")]
                    columns += [block.column("row_id").take(pa.array(owner[part])), pa.array(first[part])]
                    columns += [pa.array(bodies[part], pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["anchor", "n", "row_id", "first", "body"])

    return texts.mapInArrow(cut, "anchor bigint, n bigint, row_id bigint, first int, body binary")


class _Shard:
    """Distinct stretches of whole anchor groups, and where each occurs."""

    def __init__(self) -> None:
        self.bodies: list[bytes] = []
        self.size = 0
        self.of: list[int] = []
        self.row_ids: list[int] = []
        self.firsts: list[int] = []
        self.split: dict[int, tuple[int, int]] = {}  # distinct stretches of anchors dealt over several shards

    def add(self, known: dict[bytes, int], body: bytes, row_id: int, first: int, anchor: int, parts: int) -> None:
        number = known.get(body)
        if number is None:
            number = known[body] = len(self.bodies)
            self.bodies.append(body)
            self.size += len(body)
            if parts > 1:
                self.split[number] = (anchor, parts)
        self.of.append(number)
        self.row_ids.append(row_id)
        self.firsts.append(first)

    def results(self, length: int) -> Iterator[pa.RecordBatch]:
        of = np.array(self.of)
        copies = np.bincount(of, minlength=len(self.bodies))
        flags, bounds = repeated_starts(self.bodies, copies, length)
        part, first, last = _flag_runs(flags, bounds)
        counts = np.bincount(part, minlength=len(self.bodies))
        begins = np.cumsum(counts) - counts
        taken = counts[of]
        ends = np.cumsum(taken)
        at = np.repeat(begins[of] - (ends - taken), taken) + np.arange(ends[-1])
        shift = np.repeat(np.array(self.firsts, dtype=np.int64), taken)
        row_ids = np.repeat(np.array(self.row_ids, dtype=np.int64), taken)
        yield _found(row_ids, first[at] + shift, last[at] + shift)
        if self.split:
            yield from self._open_strings(of, flags, bounds, length)

    def _open_strings(self, of: np.ndarray, flags: np.ndarray, bounds: np.ndarray, length: int) -> Iterator[pa.RecordBatch]:
        """Sorted fingerprints of a split anchor's strings, by range; starts known to repeat have no place."""
        place = np.zeros(len(self.bodies), dtype=np.int64)
        place[of] = np.arange(len(of))
        groups: dict[tuple[int, int], list[int]] = {}
        for number, key in self.split.items():
            groups.setdefault(key, []).append(number)
        for (anchor, parts), numbers in groups.items():
            prints = np.concatenate([_rolling(np.frombuffer(self.bodies[k], dtype=np.uint8), length) for k in numbers])
            row_ids = np.concatenate([np.full(bounds[k + 1] - bounds[k], self.row_ids[place[k]]) for k in numbers])
            starts = np.concatenate([np.arange(bounds[k + 1] - bounds[k]) + self.firsts[place[k]] for k in numbers])
            starts[np.concatenate([flags[bounds[k] : bounds[k + 1]] for k in numbers])] = -1
            _, once = np.unique(prints, return_index=True)
            ranges = -(-parts // 8)
            slot = (prints[once] >> np.uint64(32)).astype(np.int64) * ranges >> 32
            for number in np.unique(slot):
                own = once[slot == number]
                yield _found(None, None, None, anchor, int(number), prints[own], row_ids[own], starts[own])


_FOUND = (
    "row_id bigint, first int, last int, anchor bigint, slot int, "
    "prints array<bigint>, row_ids array<bigint>, starts array<int>"
)


def _found(row_id, first, last, anchor=None, slot=None, prints=None, row_ids=None, starts=None) -> pa.RecordBatch:
    """Rows of repeated starts, or one row of a split anchor's sorted fingerprints."""
    count = 1 if row_id is None else len(row_id)
    long, short = pa.int64(), pa.int32()

    def column(values: np.ndarray | None, kind: pa.DataType) -> pa.Array:
        return pa.nulls(count, kind) if values is None else pa.array(values).cast(kind)

    def listed(values: np.ndarray | None, kind: pa.DataType) -> pa.Array:
        return pa.nulls(count, pa.list_(kind)) if values is None else pa.array([values.astype(kind.to_pandas_dtype())], pa.list_(kind))

    columns = [column(row_id, long), column(first, short), column(last, short)]
    columns += [pa.array([anchor] * count, long), pa.array([slot] * count, short)]
    columns += [listed(None if prints is None else prints.view(np.int64), long), listed(row_ids, long), listed(starts, short)]
    return pa.RecordBatch.from_arrays(columns, [part.split()[0] for part in _FOUND.split(", ")])


def _search_shards(bodies: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Repeated starts within each shard; rows arrive sorted by anchor and part."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, key, known = _Shard(), None, {}
        for batch in batches:
            for anchor, part, parts, row_id, first, body in zip(*(column.to_pylist() for column in batch.columns)):
                if (anchor, part) != key:
                    if shard.size >= shard_bytes:
                        yield from shard.results(length)
                        shard = _Shard()
                    key, known = (anchor, part), {}
                shard.add(known, body, row_id, first, anchor, parts)
        if shard.of:
            yield from shard.results(length)

    return bodies.mapInArrow(search, _FOUND)


def _merge_shards(open_strings: DataFrame) -> DataFrame:
    """Starts whose string another shard of the same anchor holds too, found by binary search."""

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        shards = [values.as_py() for values in table["prints"]]
        every = np.sort(np.concatenate([np.array(prints, dtype=np.int64) for prints in shards]))
        rows, starts = [], []
        for prints, row_ids, own in zip(shards, table["row_ids"].to_pylist(), table["starts"].to_pylist()):
            wanted = np.array(prints, dtype=np.int64)
            again = np.searchsorted(every, wanted, side="right") - np.searchsorted(every, wanted, side="left") > 1
            again &= np.array(own) >= 0
            rows.append(np.array(row_ids, dtype=np.int64)[again])
            starts.append(np.array(own, dtype=np.int32)[again])
        at = pa.array(np.concatenate(starts))
        return pa.table({"row_id": pa.array(np.concatenate(rows)), "first": at, "last": at})

    return open_strings.groupBy("anchor", "slot").applyInArrow(merge, "row_id bigint, first int, last int")


def remove_repeats(
    docs: DataFrame, *, length: int = REPEAT_BYTES, part_stretches: int = ANCHOR_STRETCHES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """``doc_id, kept, n_bytes, n_removed, n_spans`` per row of ``docs`` (doc_id, text).

    ``kept`` holds the bytes that are left. Anchors with more than
    ``part_stretches`` stretches are dealt over several shards.
    """
    if length < 2 * _GRAM:
        raise ValueError(f"strings must have at least {2 * _GRAM} bytes")
    spark = docs.sparkSession
    run = new_run_dir(spark, "repeats")
    texts = docs.select(
        F.xxhash64("doc_id", "text").alias("row_id"), F.col("doc_id").cast("bigint"), F.col("text").cast("string")
    )
    stretches = _stretch_rows(texts.select("row_id", "text"), length)
    counted = stretches.groupBy("anchor").agg(F.sum("times").alias("n")).where("n > 1")
    listed = stretches.join(counted, "anchor").groupBy("row_id")
    listed = listed.agg(F.collect_list(F.struct("anchor", "n", "first", "last")).alias("stretches"))
    bodies = _cut_stretches(texts.select("row_id", "text").join(listed, "row_id"), length)
    parts = F.ceil(F.col("n") / part_stretches).cast("int")
    dealt = bodies.select(
        "anchor", F.pmod(F.xxhash64("row_id"), parts).cast("int").alias("part"), parts.alias("parts"), "row_id", "first", "body"
    )
    dealt = dealt.repartition("anchor", "part").sortWithinPartitions("anchor", "part")
    found = read_table(spark, write_table(_search_shards(dealt, length, shard_bytes), f"{run}/found"))
    merged = _merge_shards(found.where("anchor is not null").select("anchor", "slot", "prints", "row_ids", "starts"))
    starts = found.where("row_id is not null").select("row_id", "first", "last").union(merged)
    starts = starts.groupBy("row_id").agg(F.collect_list(F.struct("first", "last")).alias("starts"))
    starts = read_table(spark, write_table(starts, f"{run}/starts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, own in zip(batch.column("text").to_pylist(), batch.column("starts").to_pylist()):
                data = (text or "").encode()
                at, kept, removed, spans = 0, [], 0, 0
                for start in sorted(own or [], key=lambda s: s["first"]):
                    first, end = start["first"], start["last"] + length
                    if first > at or not spans:
                        kept.append(data[at:first])
                        spans += 1
                        at = first
                    removed += max(0, end - at)
                    at = max(at, end)
                rows.append((b"".join(kept) + data[at:], len(data), removed, spans))
            kept, *numbers = zip(*rows) if rows else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(kept, pa.binary()), *[pa.array(n, pa.int64()) for n in numbers]],
                ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"],
            )

    # only texts that may lose something travel to their starts
    flags = key_bitmap(starts, "row_id")
    touched = flagged_rows(texts, flags, "row_id").join(starts, "row_id", "left")
    whole = flagged_rows(texts, flags, "row_id", flagged=False).withColumn("starts", F.lit(None).cast(_STARTS))
    return touched.unionByName(whole).mapInArrow(
        cut, "doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint"
    )


def repeats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every 200-byte repeat from all documents; the remaining bytes appear as their SHA-256."""
    result = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return result.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
