import hashlib
import random
import re

import pytest

from streamtables.llm.turn_repair import plan_repairs, repair_report, repaired_digests, repaired_turns

DDL = "conv_id bigint, turn bigint, role string, text string"
ROLES = {"u": "user", "a": "assistant"}


def repaired_by_hand(turns):
    """Every list of edits up to equal prefixes: per shape reached, the cheapest and then first one."""
    said, faults, report = set(), [], dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
    for role, text in turns:
        letters = re.sub(r"[ \t-\r]", "", text)
        if not letters:
            faults.append("blank")
        elif (role, text) in said:
            faults.append("duplicate")
        else:
            faults.append("truncated" if letters[-1] not in ".!?" else None)
        said.add((role, text))
        if faults[-1]:
            report[faults[-1]] += 1
    initials = [role[:1] for role, _ in turns]
    report["illegal"] = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))

    def grown(best):
        for _ in range(4):  # insertions
            for shape, (cost, audit, rows) in list(best.items()):
                role = "a" if shape.endswith("u") else "u"
                keep(best, shape[-1:] + role, (cost + 2, audit + "I", [*rows, (ROLES[role], "")]))
        return best

    def keep(best, shape, option):
        shape = shape[-1:] if shape else ""
        if shape not in best or option[:2] < best[shape][:2]:
            best[shape] = option

    best = grown({"": (0, "", [])})
    for (role, text), fault in zip(turns, faults):
        after = {}
        for shape, (cost, audit, rows) in best.items():
            keep(after, shape, (cost + 3, audit + "D", rows))
            if fault in ("blank", "duplicate"):
                continue
            extra = int(fault == "truncated")
            expected = "a" if shape == "u" else "u"
            if role[:1] == expected or (role[:1] == "s" and not shape):
                keep(after, shape + role[0], (cost + extra, audit + "K", [*rows, (role, text)]))
            keep(after, shape + expected, (cost + 2 + extra, audit + "R", [*rows, (ROLES[expected], text)]))
        best = grown(after)
    cost, audit, rows = min((best[shape] for shape in ("", "a") if shape in best), key=lambda option: option[:2])
    return report | {"cost": cost, "audit": audit}, rows


def made_turns(seed, conversations, longest):
    """Invented turns with every fault, unknown roles, missing and repeated numbers."""
    rng = random.Random(seed)
    rows = []
    for conv_id in range(conversations):
        for turn in range(rng.randint(1, longest)):
            role = rng.choice(["user", "assistant"] * 4 + ["system", "tool", "", None])
            text = rng.choice(["Yes.", "no", f"{turn}!", f"{turn} and", " ", "", None, "why?\n", f"x{turn}."])
            rows += [(conv_id, rng.choice([turn, turn, turn, None, turn + 1]), role, text)] * rng.choice([1, 1, 1, 1, 2])
    return rows


def in_order(spark, rows):
    """Turns in the order that the repair takes equal numbers in."""
    from streamtables.llm.turn_repair import _turns

    frame = spark.createDataFrame(rows, DDL)
    own = {}
    for r in _turns(frame).orderBy("conv_id", "turn", "role", "h1", "h2").collect():
        own.setdefault(r["conv_id"], []).append((r["turn"], r["role"], r["text"]))
    return frame, own


@pytest.mark.parametrize(("seed", "longest", "chunk_turns"), [(1, 7, 1 << 16), (2, 12, 1), (3, 40, 4)])
def test_repairs_equal_those_of_all_edit_lists(spark, seed, longest, chunk_turns):
    turns, own = in_order(spark, made_turns(seed, 40, longest))
    plans = plan_repairs(turns.repartition(5), chunk_turns)
    report = {r["conv_id"]: r.asDict() for r in repair_report(plans).collect()}
    rows = {}
    repaired = repaired_turns(turns, plans)
    for r in sorted(repaired.collect(), key=lambda r: (r["conv_id"], r["position"])):
        rows.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    digests = {r["conv_id"]: r["repaired_sha256"] for r in repaired_digests(repaired).collect()}
    assert set(report) == set(own)
    for conv_id, said in own.items():
        want, left = repaired_by_hand([turn[1:] for turn in said])
        numbers = {turn for turn, _, _ in said if turn is not None}
        want |= {"conv_id": conv_id, "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0}
        assert report[conv_id] == want
        assert rows.get(conv_id, []) == left
        if left:
            assert digests[conv_id] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest()
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in left))


def test_odd_tables(spark):
    turns = spark.createDataFrame([(None, 0, "user", "Hi.", 1), (None, 1, "assistant", "Yes.", 2)], DDL + ", state int")
    plans = plan_repairs(turns)
    assert repair_report(plans).first()["audit"] == "KK"
    assert [r["text"] for r in repaired_turns(turns, plans).collect()] == ["Hi.", "Yes."]
    none = turns.where("false")
    assert repair_report(plan_repairs(none)).collect() == [] == repaired_turns(none, plan_repairs(none)).collect()


def test_a_long_conversation_in_many_chunks(spark):
    turns = spark.range(30_000).selectExpr(
        "1L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "if(id % 100 = 7, '', concat(id, '.')) as text"
    )
    row = repair_report(plan_repairs(turns, 1_000)).first()
    assert (row["blank"], row["cost"], row["illegal"], row["gaps"]) == (300, 300 * 5, 0, 0)
    assert len(row["audit"]) == 30_300 and row["audit"].count("D") == 300
