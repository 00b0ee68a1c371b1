"""Named batch and streaming jobs over a folder of landed tables.

Each entry maps a job name to a function ``(spark, tables_dir)`` that reads
``<tables_dir>/<table>.parquet``, writes its tables below the work root
(``spark.checkpoint.dir``) and returns its result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from streamtables.plans import (
    bank_balance,
    bookings,
    connector,
    favourite_color,
    mentions,
    records,
    search,
    staff,
    statuses,
    strict,
    tweets,
    word_count,
)
from streamtables.streaming import bank_balance as bank_balance_stream
from streamtables.streaming import connector as connector_stream
from streamtables.streaming import favourite_color as favourite_color_stream
from streamtables.streaming import fold as fold_stream
from streamtables.streaming import replay, trends
from streamtables.streaming import tweets as tweet_streams
from streamtables.streaming import word_count as word_count_stream

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "word_count": word_count.word_count_job,
    "tokenize": word_count.tokenize_job,
    "word_count_unicode": word_count.word_count_unicode_job,
    "top_words": word_count.top_words_job,
    "approx_top_words": word_count.approx_top_words_job,
    "approx_distinct_words": word_count.approx_distinct_words_job,
    "wire_encode": word_count.wire_encode_job,
    "bank_balance": bank_balance.bank_balance_job,
    "bank_balance_changelog": bank_balance.bank_balance_changelog_job,
    "decode_transactions": bank_balance.decode_transactions_job,
    "transaction_rejects": bank_balance.transaction_rejects_job,
    "envelope_wrap": bank_balance.envelope_wrap_job,
    "fold_by_key": bank_balance.fold_by_key_job,
    "favourite_color": favourite_color.favourite_color_job,
    "current_votes": favourite_color.current_votes_job,
    "color_deltas": favourite_color.color_deltas_job,
    "scan_records": records.scan_records_job,
    "replay_topic_stream": replay.replay_topic_stream_job,
    "seek_partition": records.seek_partition_job,
    "take_from_offset": records.take_from_offset_job,
    "count_by_key": records.count_by_key_job,
    "latest_by_key": records.latest_by_key_job,
    "peek_metrics": records.peek_metrics_job,
    "publish_records": records.publish_records_job,
    "publish_by_key": records.publish_by_key_job,
    "delivery_report": records.delivery_report_job,
    "status_fields": tweets.status_fields_job,
    "popular_tweets": tweets.popular_tweets_job,
    "filter_keywords": tweets.filter_keywords_job,
    "index_tweets": tweets.index_tweets_job,
    "upsert_documents": tweets.upsert_documents_job,
    "lookup_documents": tweets.lookup_documents_job,
    "route_statuses": tweets.route_statuses_job,
    "envelope_unwrap": connector.envelope_unwrap_job,
    "connector_deletes": connector.connector_deletes_job,
    "connector_ingest": connector.connector_ingest_job,
    "unified_statuses": statuses.unified_statuses_job,
    "trending_hashtags": trends.trending_hashtags_job,
    "search_documents": search.search_documents_job,
    "xml_element_names": staff.xml_element_names_job,
    "staff_records": staff.staff_records_job,
    "double_bookings": bookings.double_bookings_job,
    "account_statements": bank_balance.account_statements_job,
    "keyword_mentions": mentions.keyword_mentions_job,
    "word_count_stream": word_count_stream.word_count_stream_job,
    "bank_balance_stream": bank_balance_stream.bank_balance_stream_job,
    "materialized_state": bank_balance_stream.materialized_state_job,
    "favourite_color_stream": favourite_color_stream.favourite_color_stream_job,
    "stage_through": favourite_color_stream.stage_through_job,
    "popular_tweets_stream": tweet_streams.popular_tweets_stream_job,
    "index_tweets_stream": tweet_streams.index_tweets_stream_job,
    "upsert_documents_stream": tweet_streams.upsert_documents_stream_job,
    "connector_ingest_stream": connector_stream.connector_ingest_stream_job,
    "overdrafts_stream": fold_stream.overdrafts_stream_job,
    "strict_jobs": strict.strict_jobs,
}
