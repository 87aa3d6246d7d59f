"""Stretches of text that repeat a short sequence of words over and over.

A run is a stretch of words whose smallest period q goes through it at least four
times and which no neighbouring word continues. Its words without the last q are found
again q words later, and cannot be extended to either side: they are a maximal pair.

All maximal pairs lie in the tree of common prefixes of a text's suffixes, which is
walked from its leaves up. Each inner node stands for the repeated words of one
length and lists where they occur, by position, each with the word to its left. Where
two children meet, a pair is maximal when the words to the left differ. As a run's
words overlap themselves, the nearest occurrence is always q words on: any other one
between would mean a shorter period. So only neighbours in the merged list are
compared, and each run is found exactly once, with its full extent.
"""

from __future__ import annotations

import re
from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchcredit.llm.pieces import map_text

WORD = re.compile(r"[^\x20\x09-\x0D]+")

#: A run has at least this many words and this many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Shortest repeated part of a run: all of its words but one period.
_LEAST_COMMON = min(max(LEAST_WORDS, LEAST_PERIODS * q) - q for q in range(1, LEAST_WORDS))


def suffix_order(keys: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The sorted order of all suffixes of ``keys``, by doubling the length compared.

    Also returns, for the lengths 1, 2, 4, ..., a rank of every position: equal ranks
    mean that as many keys from there on are equal. The last key must occur once.
    """
    n = len(keys)
    order = np.argsort(keys, kind="stable")
    rank = np.empty(n, np.int32)
    open_slots, value, ranks = np.arange(n), keys[order], []
    while True:
        starts = np.flatnonzero(np.r_[True, value[1:] != value[:-1]]) if len(value) else np.arange(0)
        sizes = np.diff(np.r_[starts, len(value)])
        rank[order[open_slots]] = np.repeat(open_slots[starts], sizes)
        ranks.append(rank.copy())
        open_slots = open_slots[np.repeat(sizes > 1, sizes)]
        if not len(open_slots):
            return order, ranks
        tied = order[open_slots]
        value = rank[tied].astype(np.int64) * n + rank[tied + (1 << len(ranks) - 1)]
        again = np.argsort(value, kind="stable")
        order[open_slots], value = tied[again], value[again]


def common_lengths(order: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
    """How many first keys each suffix shares with the one before it in ``order``; the first has 0."""
    a, b = order[:-1].copy(), order[1:].copy()
    common = np.zeros(len(order), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        equal = np.flatnonzero(ranks[level][a] == ranks[level][b])
        for side in (a, b):
            side[equal] += 1 << level
        common[equal + 1] += 1 << level
    return common


def _merge(ours: list[int], theirs: list[int], common: int, before: np.ndarray, found: list[tuple[int, int, int]]) -> list[int]:
    """Both lists as one; adds a run (start, length, period) for each maximal pair of new neighbours."""
    few, many = (ours, theirs) if len(ours) < len(theirs) else (theirs, ours)
    for i, at in enumerate(few):
        slot = bisect(many, at)
        pairs = []
        if slot < len(many) and (i + 1 == len(few) or few[i + 1] > many[slot]):
            pairs.append((at, many[slot]))
        if slot and (i == 0 or few[i - 1] < many[slot - 1]):
            pairs.append((many[slot - 1], at))
        for first, second in pairs:
            period = second - first
            length = common + period
            if length >= LEAST_PERIODS * period and length >= LEAST_WORDS and before[first] != before[second]:
                found.append((first, length, period))
    if len(few) < 8:
        for at in few:
            insort(many, at)
    else:
        many += few
        many.sort()
    return many


def runs(words: np.ndarray, texts: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Every run (start, length, period) of the texts, by position in ``words``.

    ``words`` holds the words of all texts as numbers from 1, each text closed by a 0;
    ``texts`` is the number of the text that a word belongs to.
    """
    if not len(words):
        return
    order, ranks = suffix_order(texts.astype(np.int64) * (int(words.max()) + 1) + words)
    common = common_lengths(order, ranks)
    before = np.r_[0, words[:-1]]
    joined = common >= _LEAST_COMMON
    found: list[tuple[int, int, int]] = []
    for group in _stretches(joined):
        nodes: list[tuple[int, list[int]]] = []
        suffixes, shared = order[group].tolist(), [*common[group].tolist()[1:], 0]
        for suffix, length in zip(suffixes, shared):
            child = [suffix]
            while nodes and nodes[-1][0] >= length:
                depth, own = nodes.pop()
                child = _merge(own, child, depth, before, found)
                if depth == length:
                    break
            nodes.append((length, child))
        yield from found
        found.clear()


def _stretches(joined: np.ndarray) -> Iterator[slice]:
    """Slices of suffixes that share enough words with the one before them, that one included."""
    edges = np.flatnonzero(np.diff(np.r_[False, joined, False].astype(np.int8)))
    for start, end in edges.reshape(-1, 2).tolist():
        yield slice(start - 1, end)


def _find(texts: list[str | None]) -> Iterator[tuple[list[tuple[int, int, int]], str]]:
    """Runs, by start and period, and the text without repetitions, for each text."""
    split = [WORD.findall(text or "") for text in texts]
    lengths = np.array([len(words) + 1 for words in split])
    ends = np.cumsum(lengths)
    numbers = np.zeros(int(ends[-1]), np.int64)
    inside = np.ones(len(numbers), bool)
    inside[ends - 1] = False
    flat = pa.array([word for words in split for word in words], pa.large_string())
    numbers[inside] = flat.dictionary_encode().indices.to_numpy(zero_copy_only=False) + 1
    owner = np.repeat(np.arange(len(split)), lengths)
    own: dict[int, list[tuple[int, int, int]]] = {}
    for start, length, period in runs(numbers, owner):
        text = int(owner[start])
        own.setdefault(text, []).append((start - int(ends[text] - lengths[text]), length, period))
    for i, words in enumerate(split):
        found = sorted(own.get(i, ()), key=lambda run: (run[0], run[2]))
        yield found, " ".join(_once(words, found))


def _once(words: list[str], found: list[tuple[int, int, int]]) -> list[str]:
    """``words`` with one period left of every run."""
    kept, at = [], 0
    for start, end in sorted((start + period, start + length) for start, length, period in found):
        kept += words[at:start]
        at = max(at, end)
    return kept + words[at:]


def find_runs(texts: DataFrame) -> DataFrame:
    """Add ``runs``, an array of (start, length, period) in words, and ``collapsed``, the text with each run's first period only.

    ``texts`` has a column ``text``; words are what white space separates, numbered from
    0. Null and empty texts have no runs and an empty ``collapsed``. Repeated rows get
    equal results. Columns of ``texts`` with the added names are replaced, others stay.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def transform(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        found = list(_find(batch.column("text").to_pylist()))
        rows = [[dict(zip(("start", "length", "period"), run)) for run in own] for own, _ in found]
        return {"runs": pa.array(rows, kind), "collapsed": pa.array([text for _, text in found], pa.string())}

    added = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return map_text(texts, "text", added, transform)
