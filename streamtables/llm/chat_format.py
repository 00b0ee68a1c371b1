"""Turn conversations into training text by a declarative template.

A template says how a turn is written (pieces around its role and text), which
pieces carry loss for which roles, and in which order roles may follow each
other, as a finite-state machine. Formatting gives one row per piece, in order;
joined, a conversation's pieces are its training text, and their flags are its
loss mask.

Control strings in a role or text are escaped: every ``<|`` gets a backslash,
``<|`` becoming ``<\\|``, and one that has backslashes gets one more. So no text
can close its own turn, and reading gives back every character.

Defined results: turns are taken by ``turn``, nulls first, equal ones by role
and text; rows that repeat a turn are turns of their own. A null role or text is
empty. Rows without ``conv_id`` form one conversation. No turns, no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import compress, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtables.llm.rows import row_batches, row_tuples
from streamtables.llm.workspace import small_batches

_CONTROL = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")

SEGMENTS = "conv_id bigint, position bigint, segment int, text string, loss boolean, legal boolean, state string"
TURNS = "conv_id bigint, position bigint, role string, text string, loss string"
SUMMARY = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, valid boolean"
)


def escape(text: str) -> str:
    return _CONTROL.sub(r"<\1\\|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def _role_order() -> Mapping[str, Mapping[str, str]]:
    return {
        "start": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    }


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written and in which order roles may follow each other.

    ``pieces`` are written one after another for every turn, with ``{role}`` and
    ``{text}`` replaced; a control string, which starts with ``<|``, comes before
    every turn and after its role and its text. ``loss`` names, for each piece,
    the roles whose piece is trained on. ``states`` maps a state to the roles
    allowed in it and the states they lead to; a conversation is valid if all
    its turns are allowed and it ends in one of ``final``. A turn that is not
    allowed is written like any other and leaves the state as it is.
    """

    pieces: tuple[str, ...] = ("<|im_start|>{role}<|im_sep|>", "{text}", "<|im_end|>")
    loss: tuple[frozenset[str], ...] = (frozenset(), frozenset({"assistant"}), frozenset())
    states: Mapping[str, Mapping[str, str]] = field(default_factory=_role_order)
    start: str = "start"
    final: frozenset[str] = frozenset({"answered"})

    def __post_init__(self) -> None:
        whole = "".join(self.pieces)
        if len(self.loss) != len(self.pieces) or not whole.startswith("<|"):
            raise ValueError("a template needs a loss entry per piece, and a control string before every turn")
        if whole.count("{role}") != 1 or whole.count("{text}") != 1 or re.search(r"<\\*\{|\}(?!<\|)", whole):
            raise ValueError("a template holds {role} and {text} once, each followed by a control string")

    def write(self, role: str, text: str) -> list[str]:
        """The pieces of one turn."""
        values = {"{role}": escape(role), "{text}": escape(text)}
        return [re.sub(r"\{role\}|\{text\}", lambda found: values[found[0]], piece) for piece in self.pieces]

    def reader(self) -> re.Pattern[str]:
        """Matches one written turn, with groups ``role`` and ``text``."""
        pattern = re.escape("".join(self.pieces))
        for name in ("role", "text"):
            pattern = pattern.replace(re.escape(f"{{{name}}}"), rf"(?P<{name}>[^<]*(?:<(?!\|)[^<]*)*)")
        return re.compile(pattern)


CHAT_TEMPLATE = ChatTemplate()


def format_conversations(turns: DataFrame, template: ChatTemplate = CHAT_TEMPLATE) -> DataFrame:
    """One row per written piece of ``turns`` (conv_id, turn, role, text):
    ``conv_id, position, segment, text, loss, legal, state``.

    ``position`` numbers a conversation's turns from 0 and ``segment`` a turn's
    pieces; ``legal`` tells whether the template allows the turn's role there, and
    ``state`` is the machine's state after it. A conversation's rows come together
    and in order, one turn at a time, so its length does not matter.
    """
    small_batches(turns.sparkSession)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, said in groupby(row_tuples(batches), itemgetter(0)):
            state = template.start
            for position, (_, role, text) in enumerate(said):
                following = template.states.get(state, {}).get(role)
                legal, state = following is not None, following or state
                for number, piece in enumerate(template.write(role, text)):
                    yield conv_id, position, number, piece, role in template.loss[number], legal, state

    ordered = (
        turns.select(
            F.col("conv_id").cast("bigint"),
            F.col("turn").cast("bigint"),
            F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
            F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "role", "text")
    )
    return ordered.mapInArrow(lambda batches: row_batches(segments(batches), SEGMENTS), SEGMENTS)


def in_order(segments: DataFrame) -> DataFrame:
    """Stored segments, with each conversation's together and in order again."""
    return segments.repartition("conv_id").sortWithinPartitions("conv_id", "position", "segment")


def _read(batches: Iterator[pa.RecordBatch], template: ChatTemplate) -> Iterator[tuple]:
    """Per written turn: id, position, role, text, text under loss, characters, legal, state."""
    turn = template.reader()
    for (conv_id, position), pieces in groupby(row_tuples(batches), itemgetter(0, 1)):
        _, _, _, texts, losses, legals, states = zip(*pieces)
        written = "".join(texts)
        found = turn.fullmatch(written)
        if found is None:
            raise ValueError(f"conversation {conv_id}: turn {position} is not written by this template")
        trained = unescape("".join(compress(texts, losses)))
        yield conv_id, position, unescape(found["role"]), unescape(found["text"]), trained, len(written), legals[0], states[0]


def read_conversations(segments: DataFrame, template: ChatTemplate = CHAT_TEMPLATE) -> DataFrame:
    """The turns that segments in order were written from: ``conv_id, position,
    role, text`` and ``loss``, the unescaped text of the turn that is trained on."""
    return segments.mapInArrow(lambda batches: row_batches((t[:5] for t in _read(batches, template)), TURNS), TURNS)


def summarise(segments: DataFrame, template: ChatTemplate = CHAT_TEMPLATE) -> DataFrame:
    """What segments in order hold, per conversation, read back from them.

    ``turns_sha256`` is the digest of every turn's role and text, a line feed after
    each; ``loss_sha256`` that of all text under the loss mask; lengths are in
    characters. ``valid`` tells whether the conversation follows the template's
    order of roles from start to end.
    """

    def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, turns in groupby(_read(batches, template), itemgetter(0)):
            said, learned = sha256(), sha256()
            count, trained, written, valid, last = 0, 0, 0, True, template.start
            for _, _, role, text, loss, chars, legal, last in turns:
                said.update(f"{role}\n{text}\n".encode())
                learned.update(loss.encode())
                count, trained, written, valid = count + 1, trained + len(loss), written + chars, valid and legal
            valid = valid and last in template.final
            yield conv_id, count, said.hexdigest(), trained, learned.hexdigest(), written, valid

    return segments.mapInArrow(lambda batches: row_batches(conversations(batches), SUMMARY), SUMMARY)
