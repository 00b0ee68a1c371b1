import math
import os

import pytest

from streamtables.plans.search import SEARCH_DOCUMENTS_SQL, build_index, search, search_documents_job
from tests.oracle import assert_same


def test_one_index_serves_several_searches(spark, scratch):
    texts = [("1", "Red fox"), ("2", "red RED hen"), ("3", "blue hen"), ("4", "..."), ("5", None), ("6", "Red fox")]
    index = build_index(spark.createDataFrame(texts, "id string, text string"), f"{scratch}/index")

    def found(best, *terms):
        rows = search(spark, index, spark.createDataFrame([(term,) for term in terms], "term string"), best).collect()
        return {(row["term"], row["rank"]): (row["id"], row["score"]) for row in rows}

    rarity, length = math.log(1 + (4 - 3 + 0.5) / 3.5), 0.25 + 0.75 * 3 / (9 / 4)
    best = found(10, "red", "red hen", "cow", "!")
    assert best["red", 1] == ("2", round(rarity * 2.2 * 2 / (2 + 1.2 * length), 6))
    assert [best["red", rank][0] for rank in (1, 2, 3)] == ["2", "1", "6"] and best["red", 2][1] == best["red", 3][1]
    assert {term for term, _ in best} == {"red", "red hen"} and len(best) == 7
    assert [key for key in found(1, "FOX", "fox")] and {v[0] for v in found(1, "FOX", "fox").values()} == {"1"}
    assert found(10, "!") == {}


def test_empty_index(spark, scratch):
    index = build_index(spark.createDataFrame([], "id string, text string"), f"{scratch}/index")
    assert search(spark, index, spark.createDataFrame([("red",)], "term string")).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_equal_their_sql(spark, data_root, folder):
    if not os.path.isdir(f"{data_root}/{folder}"):
        pytest.skip(f"no {folder} tables")
    assert_same(search_documents_job(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", SEARCH_DOCUMENTS_SQL)
