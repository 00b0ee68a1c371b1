import pytest

from streamtables.sources.jdbc import jdbc_options


def test_options_slice_the_bounds_column():
    # made-up connection URL; nothing connects to it
    options = jdbc_options("jdbc:example://db.invalid/shop", "customer", "c_custkey", 1, 15000, 8)
    assert options["partitionColumn"] == "c_custkey"
    assert (options["lowerBound"], options["upperBound"], options["numPartitions"]) == ("1", "15000", "8")


def test_options_reject_bad_bounds():
    with pytest.raises(ValueError):
        jdbc_options("jdbc:example://db.invalid/shop", "t", "id", 10, 1, 4)
    with pytest.raises(ValueError):
        jdbc_options("jdbc:example://db.invalid/shop", "t", "id", 1, 10, 0)
