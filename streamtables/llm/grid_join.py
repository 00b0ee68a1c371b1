"""Link near-duplicate embeddings by an epsilon grid order join.

Unit vectors with a cosine of ``least_cosine`` or more lie within a small
distance epsilon of each other, so they do along every axis. Vectors are
sorted by their grid cell (edge epsilon) on a few leading principal axes, and
the sorted sequence is cut into intervals of ``BLOCK_VECTORS``. Intervals are
joined recursively: two long intervals are looked into only if their bounding
boxes come within epsilon, down to pairs of blocks, and within a pair down to
a few rows. A vector travels to a pair of blocks only if it comes within epsilon
of the other block's box. Whatever survives is compared exactly, in double
precision. Boxes have more axes than the order: each further one skips more.

Only vectors of equal label and dimension are compared. Equal vectors are one
node with a count, and tasks return counts and a spanning set of links, so a
large group of copies neither lands in one task nor lists its pairs.

The axes are fitted on a bounded sample (``AXIS_SAMPLE``). They decide how much
is skipped, never what is found.

Defined results: vectors without a label, that are null, zero, or hold null or
non-finite components link with nothing and are their own group. So do rows
without an id. Every row is a vector of its own, also where rows repeat an id: a
copy of a row is one more vector to link with, and rows that give one id different
vectors each have their own links and group. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.llm.components import connected_components
from streamtables.llm.workspace import new_run_dir
from streamtables.sinks.tables import read_table, write_table

ORDER_AXES = 4
AXES = 12
AXIS_SAMPLE = 5_000
BLOCK_VECTORS = 2_048
_FAN = 16
_SMALL = 256
_SPACE = ["label", "size"]
_NODE = ["first_id", "twin"]  # equal vectors' smallest id, and what tells its different vectors apart


def principal_axes(vectors: DataFrame, axes: int, sample: int) -> dict[int, np.ndarray]:
    """Leading principal directions of the sampled unit vectors, by dimension."""
    rows = vectors.select("first_id", "vector").orderBy(F.xxhash64("first_id")).limit(sample).collect()
    by_size: dict[int, list] = {}
    for row in rows:
        by_size.setdefault(len(row["vector"]), []).append(row["vector"])
    found = {}
    for size, values in by_size.items():
        unit = _unit(np.array(values, dtype=float))
        _, _, directions = np.linalg.svd(unit - unit.mean(axis=0), full_matrices=False)
        found[size] = directions[:axes]
    return found


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _project(unit: np.ndarray, axes: dict[int, np.ndarray], count: int) -> np.ndarray:
    """Coordinates on the axes; zero where there are none, which skips nothing."""
    places = np.zeros((len(unit), count))
    directions = axes.get(unit.shape[1])
    if directions is not None:
        places[:, : len(directions)] = unit @ directions.T
    return places


def _placed(vectors: DataFrame, axes: dict[int, np.ndarray], count: int) -> DataFrame:
    names = [*_SPACE, *_NODE]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            sizes, values = lists.value_lengths().to_numpy(), lists.flatten().to_numpy().astype(float)
            begins = np.cumsum(sizes) - sizes
            places = np.zeros((batch.num_rows, count))
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                places[rows] = _project(_unit(values[begins[rows][:, None] + np.arange(size)]), axes, count)
            column = pa.FixedSizeListArray.from_arrays(pa.array(places.ravel()), count).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), column], [*names, "place"])

    types = ", ".join(f"{name} bigint" for name in names)
    return vectors.select(*names, "vector").mapInArrow(place, f"{types}, place array<double>")


def grid_order(places: DataFrame, epsilon: float, axes: int) -> DataFrame:
    """Places with their ``part`` and ``number`` (from 0 in each part) in the order of their grid cells.

    Parts are ranges of the whole order, in which ids come last, so that vectors
    that share all their cells still spread over several tasks.
    """
    cells = [F.floor(F.col("place")[k] / epsilon) for k in range(axes)]
    order = [*map(F.col, _SPACE), *cells, *map(F.col, _NODE)]
    row = places.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id())
    part, number = F.shiftright("row", 33).alias("part"), F.col("row").bitwiseAND((1 << 33) - 1).alias("number")
    return row.select(*places.columns, part, number)


def in_blocks(ordered: DataFrame, block_vectors: int) -> DataFrame:
    """Number the blocks throughout the parts of ``grid_order``'s result, read from a written table.

    One count per part is collected.
    """
    rows = ordered.groupBy("part").agg(F.max("number").alias("last")).orderBy("part").collect()
    begins = np.cumsum([0, *[row["last"] // block_vectors + 1 for row in rows]]).tolist()
    parts = [(row["part"], begin) for row, begin in zip(rows, begins)]
    first = ordered.sparkSession.createDataFrame(parts, "part bigint, begin bigint")
    block = (F.col("begin") + F.floor(F.col("number") / block_vectors)).alias("block")
    return ordered.join(F.broadcast(first), "part").select(*ordered.columns, block)


def close_blocks(boxes: DataFrame, epsilon: float, axes: int, levels: int) -> DataFrame:
    """Pairs of blocks (``one`` <= ``two``) whose boxes come within ``epsilon`` along every axis.

    Pairs of intervals of ``_FAN ** level`` blocks are examined from the longest
    down, each only where the intervals around it were close.
    """

    def intervals(level: int) -> DataFrame:
        merged = [F.min(f"low{k}").alias(f"low{k}") for k in range(axes)]
        merged += [F.max(f"high{k}").alias(f"high{k}") for k in range(axes)]
        return boxes.groupBy(*_SPACE, F.floor(F.col("block") / _FAN**level).alias("at")).agg(*merged)

    pairs = None
    for level in range(levels, -1, -1):
        nodes = intervals(level).withColumn("up", F.floor(F.col("at") / _FAN))
        one = nodes.select(*_SPACE, *[F.col(c).alias(f"a_{c}") for c in nodes.columns if c not in _SPACE])
        two = nodes.select(*_SPACE, *[F.col(c).alias(f"b_{c}") for c in nodes.columns if c not in _SPACE])
        if pairs is None:
            joined = one.join(two, _SPACE)
        else:
            above = pairs.select(*_SPACE, F.col("one").alias("a_up"), F.col("two").alias("b_up"))
            joined = above.join(one, [*_SPACE, "a_up"]).join(two, [*_SPACE, "b_up"])
        near = F.col("a_at") <= F.col("b_at")
        for k in range(axes):
            near &= (F.col(f"a_low{k}") <= F.col(f"b_high{k}") + epsilon) & (F.col(f"b_low{k}") <= F.col(f"a_high{k}") + epsilon)
        pairs = joined.where(near).select(*_SPACE, F.col("a_at").alias("one"), F.col("b_at").alias("two"))
    return pairs


class _Side:
    """A block's vectors in grid order."""

    def __init__(self, ids: list[tuple[int, int]], copies: list[int], vectors: list, places: list):
        self.ids, self.copies = np.array(ids, dtype=np.int64), np.array(copies, dtype=np.int64)
        self.unit, self.places = _unit(np.array(vectors, dtype=float)), np.array(places, dtype=float)


def similar_pairs(one: _Side, two: _Side, least_cosine: float, epsilon: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of similar vectors, by recursion into halves that are close enough."""
    todo = [(0, len(one.ids), 0, len(two.ids))]
    while todo:
        a, b, c, d = todo.pop()
        left, right = one.places[a:b], two.places[c:d]
        apart = np.maximum(left.min(axis=0) - right.max(axis=0), right.min(axis=0) - left.max(axis=0))
        if (apart > epsilon).any():
            continue
        if max(b - a, d - c) <= _SMALL:
            x, y = np.nonzero(one.unit[a:b] @ two.unit[c:d].T >= least_cosine)
            yield x + a, y + c
        elif b - a >= d - c:
            middle = (a + b) // 2
            todo += [(a, middle, c, d), (middle, b, c, d)]
        else:
            middle = (c + d) // 2
            todo += [(a, b, c, middle), (a, b, middle, d)]


def sent_to_pairs(placed: DataFrame, boxes: DataFrame, pairs: DataFrame, epsilon: float, axes: int) -> DataFrame:
    """Rows of ``placed`` once per pair of blocks in which they can have a partner."""
    ways = F.array(*[F.struct(F.col(a).alias("block"), F.col(b).alias("other")) for a, b in (("one", "two"), ("two", "one"))])
    sides = pairs.select("*", F.explode(F.array_distinct(ways)).alias("way")).select(*pairs.columns, "way.*")
    sides = sides.join(boxes.withColumnRenamed("block", "other"), [*_SPACE, "other"])
    near = F.lit(True)
    for k in range(axes):
        near &= F.col("place")[k].between(F.col(f"low{k}") - epsilon, F.col(f"high{k}") + epsilon)
    return placed.join(sides, [*_SPACE, "block"]).where(near).select(*placed.columns, "one", "two")


_LINK = [*_NODE, "n", "least_id", "least_twin"]


def _joined(one: _Side, two: _Side | None, least_cosine: float, epsilon: float) -> pa.RecordBatch:
    """Per vector the number of vectors it links with here and the smallest one it is connected with."""
    other = two or one
    found = list(similar_pairs(one, other, least_cosine, epsilon))
    x = np.concatenate([pair[0] for pair in found]) if found else np.zeros(0, dtype=np.int64)
    y = np.concatenate([pair[1] for pair in found]) if found else np.zeros(0, dtype=np.int64)
    if two is None:
        x, y = x[x != y], y[x != y]
        ids = one.ids
        links = np.bincount(x, weights=one.copies[y], minlength=len(ids))
    else:
        ids = np.concatenate([one.ids, two.ids])
        links = np.concatenate(
            [np.bincount(x, two.copies[y], len(one.ids)), np.bincount(y, one.copies[x], len(two.ids))]
        )
        y = y + len(one.ids)
    order = np.lexsort((ids[:, 1], ids[:, 0]))
    least = np.argsort(order)
    while True:
        now = least.copy()
        np.minimum.at(now, x, least[y])
        np.minimum.at(now, y, now[x])
        if (now == least).all():
            break
        least = now
    rows = np.flatnonzero(links)
    found = [*ids[rows].T, links[rows].astype(np.int64), *ids[order[least[rows]]].T]
    return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(column)) for column in found], _LINK)


def _compared(rows: DataFrame, least_cosine: float, epsilon: float) -> DataFrame:
    names = ["label", "size", "one", "two"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, sides = None, {}

        def result() -> Iterator[pa.RecordBatch]:
            if sides and len(sides) == len(set(key[2:])):  # else no vector of the other block came near
                first, *rest = [_Side(*columns) for _, columns in sorted(sides.items())]
                yield _joined(first, rest[0] if rest else None, least_cosine, epsilon)

        for batch in batches:
            keys = zip(*(batch.column(name).to_pylist() for name in names))
            blocks, copies = (batch.column(name).to_pylist() for name in ("block", "copies"))
            ids = list(zip(*(batch.column(name).to_pylist() for name in _NODE)))
            vectors, places = batch.column("vector"), batch.column("place")
            for row, now in enumerate(keys):
                if now != key:
                    yield from result()
                    key, sides = now, {}
                side = sides.setdefault(blocks[row], ([], [], [], []))
                side[0].append(ids[row])
                side[1].append(copies[row])
                side[2].append(vectors[row].values.to_numpy())
                side[3].append(places[row].values.to_numpy())
        yield from result()

    return rows.mapInArrow(compare, ", ".join(f"{name} bigint" for name in _LINK))


def link_embeddings(vectors: DataFrame, *, least_cosine: float = 0.98, block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """``vec_id, n_links, component_id`` per row of ``vectors`` (vec_id, embedding, label)."""
    spark = vectors.sparkSession
    run = new_run_dir(spark, "embeddings")
    epsilon = math.sqrt(2 - 2 * least_cosine) + 1e-9

    def kept(frame: DataFrame, name: str) -> DataFrame:
        return read_table(spark, write_table(frame, f"{run}/{name}"))

    given = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>").alias("vector"), F.col("label").cast("bigint")
    )
    broken = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & ~broken & F.exists("vector", lambda x: x != 0)
    digest = [F.xxhash64("vector").alias("d1"), F.xxhash64(F.lit(1), "vector").alias("d2")]
    same = ["label", "d1", "d2"]
    nodes = given.where(usable).select("*", *digest).groupBy(*same)
    nodes = nodes.agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    size, twin = F.size("vector").cast("bigint"), F.xxhash64(*same)
    nodes = kept(nodes.withColumns({"size": size, "twin": twin}), "nodes")

    places = _placed(nodes, principal_axes(nodes, AXES, AXIS_SAMPLE), AXES)
    placed = in_blocks(kept(grid_order(places, epsilon, ORDER_AXES), "places"), block_vectors)

    low = [F.min(F.col("place")[k]).alias(f"low{k}") for k in range(AXES)]
    high = [F.max(F.col("place")[k]).alias(f"high{k}") for k in range(AXES)]
    boxes = kept(placed.groupBy(*_SPACE, "block").agg(*low, *high), "boxes")
    most = boxes.agg(F.max("block")).first()[0] or 0
    pairs = kept(close_blocks(boxes, epsilon, AXES, math.ceil(math.log(most + 1, _FAN))), "pairs")

    full = placed.join(nodes.select(*_NODE, "copies", "vector"), _NODE)
    key = [*_SPACE, "one", "two"]
    rows = sent_to_pairs(full, boxes, pairs, epsilon, AXES)
    rows = rows.repartition(*key).sortWithinPartitions(*key, "block", "number")
    links = kept(_compared(rows, least_cosine, epsilon), "links")

    counts = links.groupBy(*_NODE).agg(F.sum("n").alias("n"))
    least = F.struct(F.col("least_id").alias("first_id"), F.col("least_twin").alias("twin"))
    groups = connected_components(links.select(F.struct(*_NODE).alias("a"), least.alias("b")))
    groups = groups.select("node.*", F.col("component.first_id").alias("component"))
    classes = nodes.select(*same, *_NODE, "copies").join(counts, _NODE, "left").join(groups, _NODE, "left").select(
        *same,
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first_id").alias("component_id"),
    )
    keyed = given.select("vec_id", F.when(usable, F.col("label")).alias("label"), *digest)
    return keyed.join(classes, same, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )


def embedding_links_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate embeddings of equal label; the vector with the smallest id of each group is kept."""
    linked = link_embeddings(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return linked.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
