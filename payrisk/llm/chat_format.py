"""Conversations as training texts in windows of a token budget.

Each turn is written between markers. A window holds whole turns: the system
turn, a limited stretch of earlier turns as context, then new turns while the
running total of turn tokens stays within the budget. Only new assistant texts
count for the loss, so each is learned from once however often it is repeated.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.common import partitions
from payrisk.llm.tokens import BpeTokenizer

BEGIN, END = "<s>", "</s>"
CONTROL = r"/?s>|/?INST\]|/?SYS>>"
"""What follows the opening bracket of a string that chat models read as control: turn, instruction and system marks."""
PLAIN, ESCAPED = regex.compile(rf"(<|\[)(\\*)({CONTROL})"), regex.compile(rf"(<|\[)\\(\\*)({CONTROL})")


def escape(text: str) -> str:
    """Break control strings with a backslash behind their bracket; ones that have backslashes there get one more."""
    return PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def format_turn(role: str, text: str) -> tuple[str, int]:
    """The written turn, and where its text begins."""
    head = BEGIN + escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
    return head + escape(text) + END, len(head)


def parse_turns(written: str) -> list[tuple[str, str]]:
    """(role, text) of every turn of a window."""
    turns = []
    for turn in written.split(END)[:-1]:
        role, _, text = turn.removeprefix(BEGIN).partition("\n")
        turns.append((regex.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role)), unescape(text)))
    return turns


@dataclass
class Turn:
    written: str
    begins: int
    learned: bool
    before: int
    """Tokens of the conversation's turns before this one."""
    tokens: int


@dataclass
class Windows:
    """Cuts one conversation, turn by turn; holds no more than a window and its context."""

    conversation: object
    budget: int
    context: int
    system: Turn | None = None
    recent: deque[Turn] = field(default_factory=deque)
    new: list[Turn] = field(default_factory=list)
    total: int = 0
    number: int = 0

    def add(self, role: str, text: str, tokens_of) -> Iterator[dict]:
        written, begins = format_turn(role, text)
        turn = Turn(written, begins, role == "assistant", self.total, tokens_of(written))
        first = not self.total
        self.total += turn.tokens
        if self.new and self.total - (self.recent or self.new)[0].before + self._fixed() > self.budget:
            yield self.close()
        if not self.new:
            while self.recent and (turn.before - self.recent[0].before > self.context or self.total - self.recent[0].before + self._fixed() > self.budget):
                self.recent.popleft()
        if first and role == "system":
            self.system = turn
        self.new.append(turn)

    def _fixed(self) -> int:
        """Tokens of the system turn in a window that repeats it."""
        return self.system.tokens if self.system and self.number else 0

    def close(self) -> dict:
        repeated = [*([self.system] if self.system and self.number else []), *self.recent]
        text, spans = "".join(turn.written for turn in repeated), []
        for turn in self.new:
            if turn.learned:
                spans.append({"begin": len(text) + turn.begins, "end": len(text) + len(turn.written) - len(END)})
            text += turn.written
        row = {"conv_id": self.conversation, "window": self.number, "text": text, "tokens": sum(t.tokens for t in [*repeated, *self.new]), "repeated": len(repeated), "loss": spans}
        self.recent.extend(turn for turn in self.new if turn is not self.system)
        while self.recent and self.total - self.recent[0].before > self.context + self.recent[-1].tokens:
            self.recent.popleft()
        self.new, self.number = [], self.number + 1
        return row


WINDOWS = "conv_id long, window int, text string, tokens long, repeated int, loss array<struct<begin: int, end: int>>"


def chat_windows(
    turns: DataFrame, tokenizer: BpeTokenizer, budget: int = 1024, context: int = 256, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Training windows of every conversation: columns of ``WINDOWS``.

    ``repeated`` counts the turns at a window's start that an earlier window
    introduced; ``loss`` has the code-point spans to learn from, in order. A
    window is over budget only if one turn and the system turn are, which stand
    alone. Turns are taken by turn number (null first), then role and text; null
    roles and texts count as empty, rows with a null conversation as one
    conversation, repeated rows as further turns. An empty table gives no rows.
    """
    shared = turns.sparkSession.sparkContext.broadcast(tokenizer)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, open_ = shared.value.encode, None
        count = lambda text: len(encode(text))
        schema = pa.schema({"conv_id": pa.int64(), "window": pa.int32(), "text": pa.string(), "tokens": pa.int64(), "repeated": pa.int32(), "loss": pa.list_(pa.struct({"begin": pa.int32(), "end": pa.int32()}))})
        for batch in batches:
            rows = []
            for conversation, role, text in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3)), strict=True):
                if open_ is None or open_.conversation != conversation:
                    rows += [open_.close()] if open_ else []
                    open_ = Windows(conversation, budget, context)
                rows += open_.add(role or "", text or "", count)
            yield pa.RecordBatch.from_pylist(rows, schema)
        yield pa.RecordBatch.from_pylist([open_.close()] if open_ else [], schema)

    columns = [F.col(conv_col).cast("long").alias("conv_id"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text")]
    dealt = turns.select(*columns).repartition(partitions(turns), "conv_id")
    return dealt.sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(write, WINDOWS)


def read_windows(windows: Iterable[dict]) -> Iterator[tuple[object, Iterator[tuple[str, str, str, int]]]]:
    """Read conversations back from their windows, given in order.

    Yields (conversation, turns); each turn is (role, text, learned text,
    code points of the window that it opens, else 0). Repeated turns are skipped.
    """

    def turns(group: Iterable[dict]) -> Iterator[tuple[str, str, str, int]]:
        for window in group:
            written = window["text"]
            learned = {span["end"]: unescape(written[span["begin"] : span["end"]]) for span in window["loss"]}
            size, at = len(written), 0
            for place, (turn, (role, text)) in enumerate(zip(written.split(END), parse_turns(written), strict=False)):
                at += len(turn)
                if place >= window["repeated"]:
                    yield role, text, learned.get(at, ""), size
                    size = 0
                at += len(END)

    for conversation, group in groupby(windows, key=lambda x: x["conv_id"]):
        yield conversation, turns(group)
