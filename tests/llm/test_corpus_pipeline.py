import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_stages_return_documents_and_the_last_packs_them(spark, request, folder, scratch):
    tables_dir = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    columns, count = docs.columns, docs.count()
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, tables_dir).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        assert docs.columns == columns
        assert 0.5 * count < docs.count() <= count
        count = docs.count()
    assert docs.select("doc_id").distinct().count() == count
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, tables_dir)
    assert pieces.select("doc_id").distinct().count() == count


def test_the_heavier_domain_is_kept_whole(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    first = F.col("source").isin([f"src{n}" for n in range(5)])
    mixed = corpus_pipeline.mixed_sources(spark, docs, mid_dir)
    assert mixed.where(first).count() == docs.where(first).count() and mixed.count() < docs.count()
