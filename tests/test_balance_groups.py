"""The balance state function works on groups of accounts: its calls do not grow with the accounts."""

import numpy as np
import pandas as pd

from streamtables.streaming.bank_balance import BalanceProcessor


class Kept:
    """A value state in memory."""

    value = None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value


def plain_balances(batches):
    """One record after another, each once."""
    balances, applied, steps = {}, {}, []
    for batch in batches:
        for r in batch.sort_values(["key", "partition", "offset"]).itertuples():
            if r.offset > applied.get((r.key, r.partition), -1):
                applied[r.key, r.partition] = r.offset
                count, amount, latest = balances.get(r.key, (0, 0, 0))
                balances[r.key] = (count + 1, amount + r.amount, max(latest, r.time_ms))
                steps.append((r.key, r.partition, r.offset, *balances[r.key]))
    return steps


def test_one_call_balances_many_accounts_over_batches_with_copies():
    rng = np.random.default_rng(5)
    batches = []
    for start in (0, 300, 600, 600):  # made-up transactions; the last batch arrives again in part
        n = 400
        offset = rng.integers(start, start + 300, n)
        batches.append(
            pd.DataFrame(
                {
                    "key": [f"A{x}" for x in offset % 37],
                    "partition": (offset % 3).astype("int32"),
                    "offset": offset,
                    "amount": offset * 7919 % 201 - 100 + 2**60 * (offset % 37 == 1) * (offset % 2 * 2 - 1),
                    "time_ms": offset * 104729 % 1000 - 300,
                }
            )
        )
    processor = BalanceProcessor()
    processor.balance = Kept()
    got = [step for batch in batches for frame in processor.handleInputRows((0,), iter([batch[:150], batch[150:]]), None) for step in frame.itertuples(index=False, name=None)]
    assert sorted(got) == sorted(plain_balances(batches))
    assert len({step[0] for step in got}) == 37


def test_no_account_is_a_state_group_of_its_own(spark, mid_dir, scratch):
    from streamtables.streaming import bank_balance as balances

    balances.bank_balance_stream(spark, mid_dir, scratch, table="txn_log")
    state = spark.read.format("statestore").option("stateVarName", balances.STATE_NAME).load(f"{scratch}/checkpoints/bank_balance")
    accounts = balances.read_balance_state(spark, f"{scratch}/checkpoints/bank_balance").count()
    assert state.select("key").distinct().count() < accounts
