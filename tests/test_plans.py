"""Physical plans: Python runs only where Spark has no built-in, aggregates
combine before the shuffle, predicates and column lists reach the scan."""

import re

import pytest

from streamtables.plans import bank_balance as bb
from streamtables.plans import favourite_color as fc
from streamtables.plans import records as rc
from streamtables.plans import tweets as tw
from streamtables.plans import word_count as wc

PYTHON_NODES = r"ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonMapInArrow"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "build",
    [
        lambda s, d: wc.word_count(wc.accepted_lines(wc._lines(s, d))),
        lambda s, d: bb.bank_balance(bb.typed_transactions(bb.read_transactions(s, d))),
        lambda s, d: bb.bank_balance_changelog(bb.typed_transactions(bb.read_transactions(s, d))),
        lambda s, d: fc.favourite_color(fc.valid_votes(fc.read_votes(s, d))),
        lambda s, d: fc.color_deltas(fc.valid_votes(fc.read_votes(s, d))),
        lambda s, d: tw.keyword_matches(tw.status_fields(tw.read_tweets(s, d)), tw.read_terms(s, d)),
        lambda s, d: rc.latest_by_key_job(s, d),
    ],
)
def test_no_python_in_builtin_jobs(spark, mid_dir, build):
    assert not re.search(PYTHON_NODES, _plan(build(spark, mid_dir)))


def test_balance_combines_before_shuffle(spark, mid_dir):
    plan = _plan(bb.bank_balance(bb.typed_transactions(bb.read_transactions(spark, mid_dir))))
    partial = plan.index("partial_count(1)")
    final_exchange = plan.rindex("Exchange hashpartitioning(key")
    assert final_exchange < partial  # the plan string lists the consumer first


def test_seek_reaches_the_scan(spark, mid_dir):
    plan = _plan(rc.seek_partition_job(spark, mid_dir))
    assert "PushedFilters: [IsNotNull(partition), IsNotNull(offset), EqualTo(partition,0), GreaterThanOrEqual(offset,15)]" in plan


def test_scans_read_only_needed_columns(spark, mid_dir):
    plan = _plan(rc.count_by_key_job(spark, mid_dir))
    assert "ReadSchema: struct<key:string,topic:string,partition:int,offset:bigint>" in plan
    plan = _plan(wc.word_count(wc.accepted_lines(wc._lines(spark, mid_dir))))
    assert "ReadSchema: struct<value:string,topic:string,partition:int,offset:bigint>" in plan


def test_json_parsed_once_per_row(spark, mid_dir):
    plan = _plan(bb.bank_balance(bb.typed_transactions(bb.read_transactions(spark, mid_dir))))
    assert plan.count("parseJson") == 1
