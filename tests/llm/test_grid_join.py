import numpy as np
import pytest

from streamtables.llm.grid_join import grid_order, in_blocks, link_embeddings, sent_to_pairs
from streamtables.sinks.tables import read_table, write_table


@pytest.mark.parametrize("block", [7, 2048])
def test_links_equal_those_of_all_pairs(spark, block):
    rng = np.random.default_rng(5)
    rows = []
    for label in (1, 2, None):
        for _ in range(12):
            base = rng.normal(size=16)
            for _ in range(rng.integers(1, 9)):
                noise = rng.normal(size=16) * rng.choice([0.0, 0.05, 0.12, 0.2])
                rows.append(((base + noise).astype(np.float32).tolist(), label))
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * 16, [nan] * 16, [inf] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 0.0], [2.0, 0.0], [1e-30] * 16]
    rows += [(vector, 1) for vector in odd]
    order = rng.permutation(len(rows)).tolist()
    rows = [(number, *rows[k]) for number, k in enumerate(order)]
    usable = {
        number: np.array(vector, dtype=float) / np.linalg.norm(np.array(vector, dtype=float))
        for number, vector, label in rows
        if label is not None and vector and None not in vector and np.isfinite(vector).all() and np.any(vector)
    }
    labels = {number: label for number, _, label in rows}
    links = {number: set() for number, _, _ in rows}
    for a, one in usable.items():
        for b, two in usable.items():
            if a != b and labels[a] == labels[b] and len(one) == len(two) and one @ two >= 0.98:
                links[a].add(b)
    group = {}
    for number in links:
        todo, seen = [number], {number}
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        group[number] = min(seen)
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").repartition(3)
    found = sorted(map(tuple, link_embeddings(vectors, block_vectors=block).collect()))
    assert found == [(number, len(links[number]), group[number]) for number in sorted(links)]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    assert link_embeddings(empty).collect() == []


def test_rows_that_repeat_an_id_are_vectors_of_their_own(spark):
    east, north, west = [1.0, 0.0], [0.0, 1.0], [-1.0, 0.0]
    rows = [(5, east), (5, north), (5, north), (5, west), (2, [1.0, 0.01]), (7, [0.01, 1.0]), (None, east)]
    vectors = spark.createDataFrame([(*row, 1) for row in rows], "vec_id bigint, embedding array<double>, label int")
    found = link_embeddings(vectors, block_vectors=2).collect()
    want = [(2, 1, 2), (5, 0, 5), (5, 1, 2), (5, 2, 5), (5, 2, 5), (7, 2, 5), (None, 0, None)]
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)


def test_vectors_of_one_grid_cell_spread_over_tasks(spark, scratch):
    rows = [(1, 2, number, 0, [0.5, 0.5]) for number in range(4000)]
    places = spark.createDataFrame(rows, "label long, size long, first_id long, twin long, place array<double>")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_table(grid_order(places, 0.2, 2), f"{scratch}/ordered")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    placed = in_blocks(read_table(spark, f"{scratch}/ordered"), 100).collect()
    parts, blocks = {}, {}
    for row in placed:
        parts.setdefault(row["part"], []).append(row)
        blocks.setdefault(row["block"], []).append(row["first_id"])
    assert len(placed) == 4000 and len(parts) == 8 and max(map(len, parts.values())) < 1000
    assert sorted(blocks) == list(range(len(blocks))) and max(map(len, blocks.values())) <= 100
    assert [number for block in sorted(blocks) for number in sorted(blocks[block])] == list(range(4000))


def test_vectors_travel_only_to_pairs_they_can_link_in(spark):
    rows = [(1, 2, 0, 1, [0.0]), (1, 2, 0, 2, [0.9]), (1, 2, 1, 3, [1.0]), (1, 2, 1, 4, [2.0])]
    placed = spark.createDataFrame(rows, "label long, size long, block long, first_id long, place array<double>")
    boxes = spark.createDataFrame([(1, 2, 0, 0.0, 0.9), (1, 2, 1, 1.0, 2.0)], "label long, size long, block long, low0 double, high0 double")
    pairs = spark.createDataFrame([(1, 2, 0, 0), (1, 2, 0, 1), (1, 2, 1, 1)], "label long, size long, one long, two long")
    sent = sent_to_pairs(placed, boxes, pairs, 0.2, 1).select("one", "two", "first_id").collect()
    assert sorted(map(tuple, sent)) == [(0, 0, 1), (0, 0, 2), (0, 1, 2), (0, 1, 3), (1, 1, 3), (1, 1, 4)]
