"""Pack tokenised documents into training sequences of fixed size.

Documents are tokenised whole, closed with an end token, and only those longer
than a sequence are cut. The pieces are then placed best-fit: longest first,
each into the sequence with the least sufficient room. A local search follows.
It takes the emptiest sequence apart by moving pieces into others' gaps, by
exchanging one piece for a shorter one elsewhere, or two for one, each step of
which makes full sequences fuller (their squared fill grows), until the
sequence is empty and can go.

Pieces are packed in groups of about ``GROUP_PIECES``, chosen by a hash, each
in one task. Only their lengths are gathered there, and a group costs at most
a fraction of a sequence over packing everything at once.

Defined results: a null or empty text is just its end token; rows are packed
one by one, so repeated rows take room each; an empty table packs to nothing.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from streamtables.llm.textarrays import text_blocks
from streamtables.llm.workspace import new_run_dir
from streamtables.sinks.tables import read_table, write_table

SEQUENCE_TOKENS = 2048
GROUP_PIECES = 50_000
_CACHED_WORDS = 400_000
_BLOCK_BYTES = 4 << 20  # words recur more in larger blocks
_PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
_PLACES = f"{_PIECES}, sequence_id bigint, offset bigint"


class WordTokenizer:
    """Token ids of whole texts from a vocabulary that never joins letters across white space.

    Words recur, so each is tokenised once and remembered (up to a bound, after
    which the memory starts afresh); a text's ids are those of its words. A text
    that may hold a special token of the vocabulary is tokenised as a whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        special = {token.content.lower() for token in self._tokenizer.get_added_tokens_decoder().values()}
        self._special = "|".join(map(re.escape, sorted(special)))
        vocabulary = self._tokenizer.get_vocab()
        self._closes = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._closes[[number for token, number in vocabulary.items() if token.endswith("</w>")]] = True
        self._known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(one.ids, dtype=np.uint32) for one in encoded]

    def _learn(self, words: list[str]) -> None:
        """Plain words are tokenised many at a time and told apart by their closing tokens."""
        plain = [word for word in words if word.isalpha()]
        others = [word for word in words if not word.isalpha()]
        for at in range(0, len(plain), 1000):
            part = plain[at : at + 1000]
            ids = self._encode([" ".join(part)])[0]
            ends = np.flatnonzero(self._closes[ids]) + 1
            if len(ends) == len(part) and ends[-1] == len(ids):
                self._known.update(zip(part, (one.tobytes() for one in np.split(ids, ends[:-1]))))
            else:
                others += part
        self._known.update(zip(others, (ids.tobytes() for ids in self._encode(others))))

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and each text's number of ids."""
        texts = pc.fill_null(texts, "")
        lowered = pc.ascii_lower(texts)
        if self._special:
            whole = pc.match_substring_regex(lowered, self._special)
            if pc.any(whole).as_py():
                ids, counts = self._word_ids(pc.if_else(whole, "", lowered))
                parts = np.split(ids, np.cumsum(counts)[:-1])
                places = np.flatnonzero(whole.to_numpy(zero_copy_only=False)).tolist()
                for place, own in zip(places, self._encode(texts.filter(whole).to_pylist())):
                    parts[place] = own
                return np.concatenate(parts), np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
        return self._word_ids(lowered)

    def _word_ids(self, lowered: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(lowered)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self._known) > _CACHED_WORDS:
            self._known.clear()
        known = self._known
        stems = {}
        for word in distinct:
            if word not in known and word[-1:] in (".", ",") and word[:-1].isalpha():
                stems[word] = word[:-1]
        marks = {".", ","} if stems else set()
        missing = ({word for word in distinct if word not in stems} | set(stems.values()) | marks) - known.keys()
        if missing:
            self._learn(sorted(missing))
        parts = [known[stems[word]] + known[word[-1]] if word in stems else known[word] for word in distinct]
        pool = np.frombuffer(b"".join(parts), dtype=np.uint32)
        sizes = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts)) // 4
        begins = np.cumsum(sizes) - sizes
        order = coded.indices.to_numpy()
        taken = sizes[order]
        ends = np.cumsum(taken)
        ids = pool[np.repeat(begins[order] - (ends - taken), taken) + np.arange(ends[-1] if len(ends) else 0)]
        bounds = np.concatenate([[0], ends])[words.offsets.to_numpy() - words.offsets[0].as_py()]
        return ids, np.diff(bounds)


_tokenizers: dict[str, WordTokenizer] = {}


def tokenized_pieces(docs: DataFrame, vocabulary: str, *, size: int = SEQUENCE_TOKENS, end_id: int = 0) -> DataFrame:
    """Cut each text's ids, closed by ``end_id``, into pieces of at most ``size``.

    ``vocabulary`` is a tokenizer file that every executor can read. Returns
    ``doc_id, piece, start, length, ids_crc32``; the checksum covers the piece's
    ids as little-endian 32-bit numbers.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if vocabulary not in _tokenizers:
            _tokenizers[vocabulary] = WordTokenizer(vocabulary)
        tokenizer = _tokenizers[vocabulary]
        for batch in batches:
            for block in text_blocks(batch, limit=_BLOCK_BYTES):
                ids, counts = tokenizer.ids(block.column("text"))
                ids = ids.astype("<u4")
                rows: list[tuple[int, int, int, int, int]] = []
                at = 0
                for row, count in enumerate(counts.tolist()):
                    own = np.append(ids[at : at + count], np.array([end_id], dtype="<u4"))
                    at += count
                    for start in range(0, len(own), size):
                        piece = own[start : start + size]
                        rows.append((row, start // size, start, len(piece), zlib.crc32(piece.tobytes())))
                columns = np.array(rows, dtype=np.int64).reshape(-1, 5)
                yield pa.RecordBatch.from_arrays(
                    [
                        block.column("doc_id").take(pa.array(columns[:, 0])),
                        pa.array(columns[:, 1].astype(np.int32)),
                        *[pa.array(columns[:, k]) for k in (2, 3, 4)],
                    ],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(cut, _PIECES)


def best_fit(lengths: np.ndarray, size: int) -> list[list[int]]:
    """Sequences as lists of item numbers: longest first, each where the least sufficient room is left."""
    open_at: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0  # bit r is set while some sequence has room r
    bins: list[list[int]] = []
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = open_at[room].pop()
            if not open_at[room]:
                rooms &= ~(1 << room)
            bins[chosen].append(item)
        else:
            room, chosen = size, len(bins)
            bins.append([item])
        if room > length:
            open_at[room - length].append(chosen)
            rooms |= 1 << (room - length)
    return bins


class _Underfull:
    """What sequences with room offer to one that is being emptied."""

    def __init__(self, bins: list[list[int]], lengths: np.ndarray, fill: np.ndarray, size: int, source: int):
        under = np.flatnonzero((fill > 0) & (fill < size))
        under = under[under != source]
        # for every length, the roomiest sequence that holds a piece of it
        owner = np.repeat(under, [len(bins[b]) for b in under])
        held = lengths[[item for b in under for item in bins[b]]] if len(under) else np.zeros(0, dtype=np.int64)
        order = np.argsort(size - fill[owner], kind="stable")
        self.holder = np.full(size + 1, -1)
        self.holder[held[order]] = owner[order]
        self.by_room = under[np.argsort(size - fill[under], kind="stable")]

    def exchange(
        self, bins: list[list[int]], lengths: np.ndarray, fill: np.ndarray, size: int, source: int
    ) -> tuple[list[int], int, list[int]] | None:
        """Pieces of ``source``, the sequence they can go to and what comes back for them, or None."""
        by_length = {int(lengths[item]): item for item in bins[source]}
        own = sorted(by_length, reverse=True)
        rooms = size - fill[self.by_room]
        for length in own:
            fits = self.by_room[rooms >= length]
            if len(fits):
                return [by_length[length]], int(fits[np.argmin(size - fill[fits])]), []
        groups = [[by_length[length]] for length in own]
        for place, length in enumerate(own):
            twice = [item for item in bins[source] if lengths[item] == length][:2]
            groups += [twice] if len(twice) == 2 else []
            groups += [[by_length[length], by_length[other]] for other in own[place + 1 :]]
        room = np.where(self.holder >= 0, size - fill[self.holder], -1)
        steps = np.arange(size + 1)
        for group in groups:
            total = int(lengths[group].sum())
            gain = total - steps[:total]
            able = np.flatnonzero((room[:total] >= gain) & (fill[self.holder[:total]] + gain > fill[source]))
            for length in able.tolist():  # the shortest piece in return leaves the source emptiest
                target = int(self.holder[length])
                back = next((item for item in bins[target] if lengths[item] == length), None)
                if back is not None:
                    return group, target, [back]
        return None


def empty_by_exchange(bins: list[list[int]], lengths: np.ndarray, size: int) -> list[list[int]]:
    """Take sequences apart, emptiest first, until all that have room have resisted since one was emptied.

    Every step fills another sequence further at the expense of the one being
    emptied, so squared fill only grows and the search ends. A sequence that
    resists keeps the exchanges made: it is emptier than before, the others
    fuller.
    """
    fill = np.array([int(lengths[items].sum()) for items in bins], dtype=np.int64)
    least = -(-int(lengths.sum()) // size)
    alive, tried = len(bins), np.zeros(len(bins), dtype=bool)
    while alive > least:
        candidates = np.where((fill > 0) & (fill < size) & ~tried, fill, size + 1)
        source = int(candidates.argmin())
        if candidates[source] > size:
            break
        tried[source] = True
        offers, fresh = _Underfull(bins, lengths, fill, size, source), True
        while bins[source]:
            found = offers.exchange(bins, lengths, fill, size, source)
            if found is None:
                if fresh:
                    break
                offers, fresh = _Underfull(bins, lengths, fill, size, source), True
                continue
            given, target, back = found
            bins[target] = [item for item in bins[target] if item not in back] + given
            bins[source] = [item for item in bins[source] if item not in given] + back
            moved = int(lengths[given].sum()) - int(lengths[back].sum()) if back else int(lengths[given].sum())
            fill[source] -= moved
            fill[target] += moved
            fresh = False
        if not bins[source]:
            alive -= 1
            tried[:] = False
    return [items for items in bins if items]


def pack_lengths(lengths: np.ndarray, size: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece."""
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    whole = np.flatnonzero(lengths >= size)
    sequence[whole] = np.arange(len(whole))
    parts = np.flatnonzero(lengths < size)
    short = lengths[parts]
    for number, items in enumerate(empty_by_exchange(best_fit(short, size), short, size), len(whole)):
        places = parts[items]
        sequence[places] = number
        offset[places] = np.cumsum(lengths[places]) - lengths[places]
    return sequence, offset


def pack_pieces(pieces: DataFrame, *, size: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``size`` tokens, read twice."""
    groups = max(1, -(-pieces.count() // group_pieces))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered = [batch for batch in batches if batch.num_rows]
        if not gathered:
            return
        table = pa.Table.from_batches(gathered)
        sequence, offset = pack_lengths(table["length"].to_numpy(), size)
        sequence += TaskContext.get().partitionId() << 32
        table = table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))
        yield from table.to_batches(max_chunksize=10_000)

    return pieces.repartition(groups, "doc_id", "piece").mapInArrow(placed, _PLACES)


def pack_documents(docs: DataFrame, vocabulary: str, *, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise and pack: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``."""
    spark = docs.sparkSession
    pieces = write_table(tokenized_pieces(docs, vocabulary, size=size), f"{new_run_dir(spark, 'packing')}/pieces")
    return pack_pieces(read_table(spark, pieces), size=size)


def default_vocabulary() -> str:
    """The word tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack every document into sequences of 2,048 tokens."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), default_vocabulary())
