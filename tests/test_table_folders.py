"""Streams over a topic table that is a folder of several files."""

from streamtables.plans.bank_balance import bank_balance, read_transactions, typed_transactions
from streamtables.sources.records import read_topic_table
from streamtables.streaming.bank_balance import materialized_state_job


def test_streams_read_every_file_of_a_table_folder(spark, small_dir, tmp_path):
    read_topic_table(spark, small_dir, "txn_log").repartition(3).write.parquet(f"{tmp_path}/txn_log.parquet")
    expected = bank_balance(typed_transactions(read_transactions(spark, small_dir))).collect()
    state = materialized_state_job(spark, str(tmp_path)).collect()
    assert expected and sorted(map(tuple, state)) == sorted(map(tuple, expected))
