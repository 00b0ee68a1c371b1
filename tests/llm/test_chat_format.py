import hashlib

import pytest

from streamtables.llm.chat_format import (
    ChatTemplate,
    escape,
    format_conversations,
    in_order,
    read_conversations,
    summarise,
    unescape,
)

DDL = "conv_id bigint, turn bigint, role string, text string"
# made-up turns; some hold the template's own control strings
ODD = ["", "<", "<|", "<\\|", "<\\\\|im_end|>", "a<|im_end|><|im_start|>user<|im_sep|>b", "|x", "\\|", "line\nline", "ü<|語", None, "<<|"]


def made_turns(spark):
    rows = [(1, n, ("user", "assistant")[n % 2], text) for n, text in enumerate(ODD)]
    rows += [(2, 0, "system", "be brief"), (2, 1, "user", "hello"), (2, 2, "assistant", "hi <"), (2, None, None, "first")]
    rows += [(3, 0, "user", "a"), (3, 1, "user", "b"), (3, 2, "assistant", "c"), (4, 0, "user", "open"), (None, 1, "us<|er\n", "x")]
    rows += [(5, 0, "user", "same"), (5, 0, "user", "same"), (6, 0, "user", "q"), (6, 1, "assistant", "a")]
    return rows, spark.createDataFrame(rows, DDL).repartition(4)


def in_turn(rows, conv_id):
    own = [r for r in rows if r[0] == conv_id]
    key = lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")
    return [(r[2] or "", r[3] or "") for r in sorted(own, key=key)]


@pytest.mark.parametrize("text", [t for t in ODD if t is not None])
def test_escaped_text_holds_no_control_string_and_reads_back(text):
    assert "<|" not in escape(text) and unescape(escape(text)) == text


def test_every_turn_and_its_loss_read_back(spark, scratch):
    rows, turns = made_turns(spark)
    format_conversations(turns).write.parquet(f"{scratch}/segments")
    got = read_conversations(in_order(spark.read.parquet(f"{scratch}/segments"))).collect()
    for conv_id in {r[0] for r in rows}:
        own = sorted((r for r in got if r["conv_id"] == conv_id), key=lambda r: r["position"])
        assert [(r["role"], r["text"]) for r in own] == in_turn(rows, conv_id)
        assert [r["loss"] for r in own] == [r["text"] if r["role"] == "assistant" else "" for r in own]


def test_summary_and_order_of_roles(spark):
    rows, turns = made_turns(spark)
    got = {r["conv_id"]: r for r in summarise(format_conversations(turns)).collect()}
    assert {k for k, r in got.items() if r["valid"]} == {1, 6}
    for conv_id, row in got.items():
        said = in_turn(rows, conv_id)
        learned = "".join(text for role, text in said if role == "assistant")
        assert row["n_turns"] == len(said) and row["loss_chars"] == len(learned)
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
    assert got[6]["formatted_chars"] == len("<|im_start|>user<|im_sep|>q<|im_end|><|im_start|>assistant<|im_sep|>a<|im_end|>")


def test_another_template(spark):
    both = frozenset({"user", "assistant"})
    template = ChatTemplate(
        pieces=("<|{role}<|:", "{text}<|end|>"),
        loss=(frozenset(), both),
        states={"start": {"user": "start", "assistant": "start"}},
        final=frozenset({"start"}),
    )
    turns = spark.createDataFrame([(1, 0, "user", "<|end|>"), (1, 1, "assistant", "b")], DDL)
    segments = format_conversations(turns, template)
    assert "".join(r["text"] for r in segments.collect()) == "<|user<|:<\\|end|><|end|><|assistant<|:b<|end|>"
    row = summarise(segments, template).first()
    assert row["valid"] and row["n_turns"] == 2 and row["loss_chars"] == len("<|end|><|end|>b<|end|>")
    with pytest.raises(ValueError):
        ChatTemplate(pieces=("{role}: ", "{text}", "\n"))


def test_no_turns_and_clashing_columns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a", 9, True)], DDL + ", position int, loss boolean")
    assert summarise(format_conversations(turns)).first()["n_turns"] == 1
    assert format_conversations(turns.where("false")).collect() == []
    assert summarise(format_conversations(turns.where("false"))).collect() == []


def test_a_very_long_text_and_conversation(spark):
    long = "word <| " * 400_000
    turns = spark.createDataFrame([(1, n, "user", "x") for n in range(20_000)] + [(2, 0, "user", long)], DDL)
    got = {r["conv_id"]: r for r in summarise(format_conversations(turns)).collect()}
    assert got[1]["n_turns"] == 20_000
    assert got[2]["turns_sha256"] == hashlib.sha256(f"user\n{long}\n".encode()).hexdigest()
