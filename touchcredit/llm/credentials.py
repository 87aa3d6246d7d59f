"""Credentials left in texts: known formats, and dense random strings found by entropy.

A window slides over every long run of the characters of a class. The counts of its
characters change by one in and one out a step, and so does the window's Shannon
entropy. Where windows reach the bits of their class, their union is reported. Runs
that match the allow-list (identifiers, alphabets, plain words) are left alone. Known
formats are reported whatever their entropy.
"""

from __future__ import annotations

import math
import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from touchcredit.llm.pieces import map_text

#: Known formats: name, pattern, and the group and number of characters that a match needs.
FORMATS = (
    (
        "assign",
        re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII),
        2,
        6,
    ),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
)

#: Classes of characters: name, characters, window length, and bits a character that a window needs.
CLASSES = (
    ("dense_hex", "0-9A-Fa-f", 24, 3.2),
    ("dense_base64", "A-Za-z0-9+/_=-", 24, 4.1),
)

#: Runs that are no credentials: unique identifiers, letters only, words and numbers joined by signs, alphabets, manuals' examples.
ALLOWED = (
    r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    r"[A-Za-z+/_=-]*",
    r"[+/_=-]*+(?:(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]++)(?:[+/_=-]++|\Z))++",
    r".*(?:0123456789|abcdefghij|ABCDEFGHIJ|EXAMPLE|example).*",
)

KINDS = tuple(name for name, *_ in (*FORMATS, *CLASSES))
Span = tuple[int, int, int]


def known_formats(text: str) -> Iterator[Span]:
    """(start, end, kind) of every match of a known format that is long enough."""
    for kind, (_, pattern, group, least) in enumerate(FORMATS):
        for found in pattern.finditer(text):
            if found.end(group) - found.start(group) >= least:
                yield found.start(), found.end(), kind


def dense_windows(run: str, window: int, bits: float) -> Iterator[tuple[int, int]]:
    """Stretches of ``run`` covered by windows with at least ``bits`` of entropy a character."""
    # The entropy of a window is log2(window) minus the sum of count * log2(count) over window.
    weight = [0.0] + [n * math.log2(n) for n in range(1, window + 1)]
    limit = (math.log2(window) - bits) * window + 1e-9
    counts = Counter(run[:window])
    total = sum(weight[n] for n in counts.values())
    start = end = -1
    for at in range(len(run) - window + 1):
        if at:
            leaving, entering = run[at - 1], run[at + window - 1]
            total += weight[counts[leaving] - 1] - weight[counts[leaving]]
            counts[leaving] -= 1
            total += weight[counts[entering] + 1] - weight[counts[entering]]
            counts[entering] += 1
        if total <= limit:
            if at > end:
                if end > 0:
                    yield start, end
                start = at
            end = at + window
    if end > 0:
        yield start, end


def find(text: str | None, allowed: re.Pattern) -> list[Span]:
    """All credentials of a text as (start, end, kind), in order; a dense stretch inside a known format is left out."""
    if not text:
        return []
    spans = sorted(known_formats(text))
    starts, ends = _union(spans)
    for kind, (_, characters, window, bits) in enumerate(CLASSES, len(FORMATS)):
        for run in re.finditer(f"[{characters}]{{{window},}}", text):
            if allowed.fullmatch(run[0]):
                continue
            for start, end in dense_windows(run[0], window, bits):
                start, end = run.start() + start, run.start() + end
                at = bisect(starts, start) - 1
                if at < 0 or ends[at] < end:
                    spans.append((start, end, kind))
    return sorted(spans, key=lambda span: (span[0], span[2]))


def _union(spans: list[Span]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches that the sorted ``spans`` cover together."""
    starts: list[int] = []
    ends: list[int] = []
    for start, end, _ in spans:
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def scan(texts: DataFrame, allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """Add ``credentials``, an array of (kind, start, end) in code points, to every row.

    ``texts`` has a column ``text``; null and empty texts have an empty array. Every
    row is searched as a whole and by itself, so repeated rows get equal results. A
    column of ``texts`` named ``credentials`` is replaced, others stay.
    """
    allow_list = re.compile("|".join(f"(?:{pattern})" for pattern in allowed) or r"(?!)", re.DOTALL)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def transform(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        found = [find(text, allow_list) for text in batch.column("text").to_pylist()]
        rows = [[{"kind": KINDS[k], "start": start, "end": end} for start, end, k in spans] for spans in found]
        return {"credentials": pa.array(rows, kind)}

    return map_text(texts, "text", "credentials array<struct<kind: string, start: bigint, end: bigint>>", transform)
