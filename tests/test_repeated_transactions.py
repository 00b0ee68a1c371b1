from streamtables.plans import bookings
from streamtables.plans.bank_balance import DOUBLE_BOOKINGS_SQL
from tests.oracle import assert_same


def test_balances_with_and_without_repeats(spark, mid_dir, odd_dir):
    for folder in (mid_dir, odd_dir):
        assert_same(bookings.double_bookings_job(spark, folder), folder, DOUBLE_BOOKINGS_SQL)


def test_a_transaction_sent_three_times_has_two_repeats(spark):
    rows = [("a", "x", 1, 5, 7), ("a", "x", 0, 9, 7), ("a", "x", 1, 6, 7), ("b", "x", 0, 1, 7), ("a", "y", 0, 2, 1)]
    counted = spark.createDataFrame(rows, "key string, value string, partition int, offset bigint, amount bigint")
    again = bookings.repeated_transactions(counted)
    assert {(r["partition"], r["offset"]) for r in again.collect()} == {(1, 5), (1, 6)}
    assert {tuple(r) for r in bookings.double_bookings(counted, again).collect()} == {("a", 4, 22, 2, 8), ("b", 1, 7, 0, 7)}
