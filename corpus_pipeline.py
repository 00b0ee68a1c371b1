"""From raw documents to packed training sequences.

Each stage takes the documents its predecessor kept and returns documents with
the same columns; the last returns the packed pieces. ``run`` writes every
stage's result to the shared work folder and reads it back, so a lost executor
costs part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.llm.mixing import DOCUMENT_WEIGHTS, document_levels, mix_sources
from streamtables.llm.packing import default_vocabulary, pack_documents
from streamtables.llm.pii import find_personal_data, redact
from streamtables.llm.shingle_join import near_duplicate_groups
from streamtables.llm.toxicity import drop_toxic, fit_lexicon, held_out
from streamtables.session import new_run_dir
from streamtables.sinks.tables import read_table, write_table


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the learned lexicon does not score as toxic."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out())
    return drop_toxic(docs, fit_lexicon(docs, labels))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id."""
    groups = near_duplicate_groups(docs, words=5, percent=80)
    others = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with the personal data in their texts replaced by its kind."""
    return redact(docs, find_personal_data(docs))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Nine tenths of the tokens, shared by target weights; what a source cannot fill goes to the others."""
    mixed = mix_sources(docs, levels=document_levels(), weights=DOCUMENT_WEIGHTS, budget_share=0.9, max_epochs=1)
    return mixed.select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' pieces and their places in sequences of 2,048 tokens."""
    return pack_documents(docs, default_vocabulary())


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("personal data", without_personal_data),
    ("source mixing", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed pieces."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = read_table(spark, write_table(stage(spark, docs, tables_dir), f"{folder}/{number}"))
    return docs
