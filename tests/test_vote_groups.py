"""The colour stream's state function works on groups of users: its calls do not grow with the users."""

import datetime as dt
from collections import Counter

import numpy as np
import pandas as pd

from streamtables.streaming import favourite_color as colours


class Kept:
    """A group's state in memory."""

    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value


def plain_deltas(held, votes):
    """One vote after another; ``held`` maps users to the place and colour of their current vote."""
    before = Counter(colour for _, colour in held.values())
    for v in votes.itertuples():
        place = (v.ts_us, v.partition, v.offset)
        if v.user not in held or place > held[v.user][0]:
            held[v.user] = (place, v.color)
    now = Counter(colour for _, colour in held.values())
    changed = {colour for colour in before | now if before[colour] != now[colour]}
    return {colour: now[colour] - before[colour] for colour in changed | set(votes["color"])}


def test_one_call_counts_many_users_over_batches_with_late_votes_and_copies():
    rng = np.random.default_rng(3)
    state, held = Kept(), {}
    batches = []
    for shown in (["red", "green"], ["blue"], ["red", "green", "blue"]):  # made-up votes
        offset = rng.choice(10_000, 300, replace=False)
        columns = {"user": [f"u{x % 41}" if x % 41 else "" for x in offset], "color": [shown[x % len(shown)] for x in offset]}
        places = {"ts_us": offset * 7919 % 501, "partition": (offset % 3).astype("int32"), "offset": offset}
        batches.append(pd.DataFrame(columns | places))
    batches.append(batches[0])
    for batch in batches:
        (found,) = colours._vote_deltas((0,), iter([batch[:120], batch[120:], batch[:50]]), state)
        assert dict(zip(found["color"], found["delta"])) == plain_deltas(held, batch)
    assert len(held) == 41 and sorted(state.get[0]) == sorted(held)


def test_no_user_is_a_state_group_of_its_own(spark, scratch):
    start = dt.datetime(2026, 3, 1)
    # made-up votes of 2,000 users; one without a time comes before all others of its user
    rows = [(f"u{n},{'red' if n % 4 else 'green'}", "v", 0, n, start) for n in range(2_000)]
    rows += [("u1,blue", "v", 0, 5_000, None), (None, "v", 0, 5_001, start), ("u2,", "v", 0, 5_002, start)]
    votes = spark.createDataFrame(rows, "value string, topic string, partition int, offset bigint, timestamp timestamp")
    votes.selectExpr("cast(null as string) key", "*").write.parquet(f"{scratch}/landing/0")
    found = colours.favourite_color_stream(spark, f"{scratch}/landing/*", scratch)
    assert set(map(tuple, found.collect())) == {("red", 1_500), ("green", 500), ("blue", 0)}
    state = spark.read.format("statestore").option("operatorId", 1).load(f"{scratch}/checkpoints/favourite_color")
    assert 0 < state.select("key.group").count() <= colours.USER_GROUPS
