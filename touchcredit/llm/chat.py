"""Chat transcripts as training windows of a bounded number of tokens.

Running sums of the turns' token counts choose spans of whole turns. Every window
of a conversation starts with its system turn, if it has one, and repeats the
last turns before the span as history. The loss mask covers each assistant text
in the window where it is new and leaves it out where it is repeated.

A turn reads ``<|im_start|>role\\ntext<|im_end|>\\n``. A control string inside a
role or text gets a backslash after its first character, and one more for every
backslash it has there already, so it can be turned back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.llm.pieces import map_text
from touchcredit.llm.token_counts import count_tokens

START, END = "<|im_start|>", "<|im_end|>"
#: Control strings of this and other common chat templates, after their first character.
_CONTROL = r"(?=\||/?s>|/?INST\]|/?SYS>)"
_ESCAPE = re.compile(rf"([<\[])(\\*){_CONTROL}")
_UNESCAPE = re.compile(rf"([<\[])\\(\\*){_CONTROL}")
_TURN = re.compile(rf"{re.escape(START)}(.*?)\n(.*?){re.escape(END)}\n", re.DOTALL)

WINDOW_TOKENS = 2_048
HISTORY_TOKENS = 512

WINDOWS = "conv_id bigint, window int, n_repeated int, text string, loss array<struct<start: int, end: int>>"


def escape(text: str) -> str:
    """``text`` without any control string."""
    return _ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _UNESCAPE.sub(r"\1\2", text)


def format_turn(role: str, text: str) -> str:
    """One turn in the template; a line break in a role is written as ``\\n``, a backslash as two."""
    return f"{START}{_role(role)}\n{escape(text)}{END}\n"


def _role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def windows(conversation: Iterator[tuple[str, str, int]], budget: int, history: int) -> Iterator[dict]:
    """Training windows of one conversation's (role, text, tokens) turns, in order.

    A window ends before the turn that would take it over ``budget`` tokens; a
    turn that is longer, alone or with the system turn, is kept whole. Up to
    ``history`` tokens of the turns before a window are repeated in it, as far
    as the budget has room for them beside the window's first new turn.
    """
    system: list[tuple[str, str, int]] = []
    past: list[tuple[str, str, int]] = []
    span: list[tuple[str, str, int]] = []
    total, number = 0, 0

    def window() -> dict:
        repeated = [*system, *past] if number else past
        parts, loss, at = [], [], 0
        for i, (role, said, _) in enumerate([*repeated, *span]):
            turn = format_turn(role, said)
            if i >= len(repeated) and role == "assistant":
                start = at + len(START) + len(_role(role)) + 1
                loss.append({"start": start, "end": at + len(turn) - len(END) - 1})
            parts.append(turn)
            at += len(turn)
        return {"window": number, "n_repeated": len(repeated), "text": "".join(parts), "loss": loss}

    for i, turn in enumerate(conversation):
        if span and total + turn[2] > budget:
            yield window()
            number += 1
            past, kept, always = [], 0, sum(n for *_, n in system)
            room = min(history, budget - always - turn[2])
            for old in reversed(span):
                if old in system or kept + old[2] > room:
                    break
                past.insert(0, old)
                kept += old[2]
            span, total = [], kept + always
        if i == 0 and turn[0] == "system":
            system = [turn]
        span.append(turn)
        total += turn[2]
    yield window()


def format_conversations(turns: DataFrame, tokenizer_path: str, budget: int = WINDOW_TOKENS, history: int = HISTORY_TOKENS) -> DataFrame:
    """Windows of all conversations: conv_id, window (from 0), n_repeated turns at its start, text and loss spans.

    ``turns`` has conv_id, turn, role and text. Turns are taken in order of
    ``turn`` (nulls first), then role and text; a null role or text is empty, and
    repeated rows are repeated turns. Turns with a null conv_id are one
    conversation. A conversation is read as a stream, so it may be of any length.

    Tokens are those of the ``tokenizers`` JSON file at ``tokenizer_path``, counted
    over each whole turn as the template writes it. A turn begins and ends where
    the tokenizer cuts anyway, so a window has as many tokens as its turns together.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(i).to_pylist() for i in range(4))))
        ready, size = [], 0
        for conv_id, own in groupby(rows, key=lambda row: row[0]):
            for window in windows((turn for _, *turn in own), budget, history):
                ready.append({"conv_id": conv_id, **window})
                size += len(window["text"])
                if size > 4_000_000:
                    yield _batch(ready, _WINDOW_KINDS)
                    ready, size = [], 0
        yield _batch(ready, _WINDOW_KINDS)

    filled = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    written = map_text(filled, "text", "written string", _written)
    counted = count_tokens(written, tokenizer_path, "written").drop("written")
    ordered = counted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text", "n_tokens").mapInArrow(run, WINDOWS)


def _written(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    turns = map(format_turn, batch.column("role").to_pylist(), batch.column("text").to_pylist())
    return {"written": pa.array(turns, pa.string())}


_WINDOW_KINDS = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("window", pa.int32()),
        ("n_repeated", pa.int32()),
        ("text", pa.string()),
        ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    ]
)


def _batch(rows: list[dict], kinds: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, kinds)


def parse(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a window."""
    return [(_read_role(role), unescape(said)) for role, said in _TURN.findall(text)]


def _read_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda found: "\n" if found[1] == "n" else found[1], unescape(role))


SUMMARY = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def summarize(formatted: DataFrame) -> DataFrame:
    """Each conversation as read back from its windows.

    n_turns and turns_sha256 (role, line break, text, line break per turn) cover
    every turn once; loss_chars and loss_sha256 cover the text under the loss mask;
    formatted_chars is the length of all windows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist())
        done = []
        for conv_id, own in groupby(rows, key=lambda row: row["conv_id"]):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for window in own:
                for role, said in parse(window["text"])[window["n_repeated"] :]:
                    turns.update(f"{role}\n{said}\n".encode())
                    n_turns += 1
                for span in window["loss"]:
                    said = unescape(window["text"][span["start"] : span["end"]])
                    loss.update(said.encode())
                    loss_chars += len(said)
                formatted_chars += len(window["text"])
            done.append((conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), formatted_chars))
            if len(done) == 10_000:
                yield _columns(done)
                done = []
        yield _columns(done)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "window")
    return ordered.select("conv_id", "n_repeated", "text", "loss").mapInArrow(run, SUMMARY)


def _columns(rows: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in SUMMARY.split(", ")]
    kinds = [pa.string() if field.endswith("string") else pa.int64() for field in SUMMARY.split(", ")]
    return pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], pa.schema(list(zip(names, kinds))))
