"""Counting a text's tokens without producing them.

A byte-level BPE merges adjacent symbols in order of merge rank. Each merge
joins two symbols into one, so a word has as many tokens as it has bytes less
the merges made. The merges of a word are found with a heap of candidate pairs
over a doubly linked list of symbols.
"""

from __future__ import annotations

import heapq
import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame

from touchcredit.llm.pieces import map_text, pieces, words

#: Pieces whose count a worker remembers; beyond it the memory is emptied, results stay the same.
REMEMBERED_PIECES = 1_000_000


def byte_symbols() -> dict[int, str]:
    """The character that stands for each byte in the vocabulary file.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    characters from 256 on, in order.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {byte: chr(byte) for byte in visible} | {byte: chr(256 + n) for n, byte in enumerate(hidden)}


class TokenCounter:
    """Token counts under the merges and special tokens of a ``tokenizers`` JSON file."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        merges = (m.split(" ") if isinstance(m, str) else m for m in parsed["model"]["merges"])
        self._rank = {tuple(pair): rank for rank, pair in enumerate(merges)}
        self._symbol = byte_symbols()
        special = [token["content"] for token in parsed["added_tokens"]]
        self._special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None
        self._known: dict[str, int] = {}

    def merges(self, word: str) -> int:
        """How many merges shorten the word's bytes."""
        symbol: list[str | None] = [self._symbol[byte] for byte in word.encode()]
        end = len(symbol)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        rank = self._rank
        heap = [(rank[pair], i, pair) for i, pair in enumerate(zip(symbol, symbol[1:])) if pair in rank]
        heapq.heapify(heap)
        made = 0
        while heap:
            _, left, pair = heapq.heappop(heap)
            right = after[left]
            if right >= end or (symbol[left], symbol[right]) != pair:
                continue  # one of the two has merged meanwhile
            made += 1
            symbol[left], symbol[right] = pair[0] + pair[1], None
            after[left] = following = after[right]
            if following < end:
                before[following] = left
                if (new := (symbol[left], symbol[following])) in rank:
                    heapq.heappush(heap, (rank[new], left, new))
            if (previous := before[left]) >= 0 and (new := (symbol[previous], symbol[left])) in rank:
                heapq.heappush(heap, (rank[new], previous, new))
        return made

    def count(self, text: str | None) -> int:
        """Tokens of a text; a special token's string inside it counts as that one token."""
        if not text:
            return 0
        found = 0
        if self._special and (parts := self._special.split(text))[1:]:
            return len(parts) - 1 + sum(map(self.count, parts))
        known = self._known
        for piece in pieces(text):
            n = known.get(piece)
            if n is None:
                n = known[piece] = sum(len(word.encode()) - self.merges(word) for word in words(piece))
            found += n
        if len(known) > REMEMBERED_PIECES:
            known.clear()
        return found


_COUNTERS: dict[str, TokenCounter] = {}


def count_tokens(df: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens`` (long), the number of tokens of each whole text; null and empty texts have none.

    A column of ``df`` named ``n_tokens`` is replaced. The tokenizer file is read
    on the driver and sent to the executors once.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = df.sparkSession.sparkContext.broadcast(file.read())

    def transform(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        if tokenizer_path not in _COUNTERS:
            _COUNTERS[tokenizer_path] = TokenCounter(definition.value)
        return {"n_tokens": pa.array(map(_COUNTERS[tokenizer_path].count, batch.column(text).to_pylist()), pa.int64())}

    return map_text(df, text, "n_tokens bigint", transform)
