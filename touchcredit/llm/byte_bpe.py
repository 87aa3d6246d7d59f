"""Byte-level BPE encoding and decoding with recursive SQL.

Inside each Spark task a DuckDB connection holds the merge table. Every word
that is new to the task enters as rows (word, position, token), starting from
single bytes. A recursive query joins neighbouring tokens with the merge table
and contracts each word's pair of lowest rank, leftmost first, until no pair
merges. Texts are put together from their words' ids and decoded from them,
a whole batch at a time in Arrow arrays.

Contracting a pair changes only the pairs beside it. As long as none of those has
a lower rank, the next pair to contract is the next occurrence of the same one, so
all occurrences up to the first that might create a lower pair may contract in one
step. Long words do so, which keeps them affordable; for the others one pair a step
is the cheaper query. Both follow the same rule for every vocabulary.
"""

from __future__ import annotations

import base64

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from touchcredit.llm.pieces import map_text, piece_starts, words

#: A worker remembers the tokens of the pieces it met last, between one and two times this number.
REMEMBERED_PIECES = 300_000
#: The same for their characters, as a text without spaces is one piece.
REMEMBERED_CHARACTERS = 8_000_000

#: So many new words go into one query, which bounds its memory.
WORDS_AT_ONCE = 20_000

#: Words of more bytes than this contract many occurrences of their lowest pair in one step.
LONG_WORD = 200

#: Rows of ``symbols`` and ``tokens``: key = word number * 2^32 + position, id = token.
_ENCODE_SQL = """
WITH RECURSIVE tokens(done, key, id) AS (
    SELECT false, key, id FROM symbols
    UNION ALL
    ({step})
)
SELECT key >> 32 AS word, id FROM tokens WHERE done ORDER BY key
"""

#: One step for each word: its leftmost pair of lowest rank becomes one token. ``best`` holds rank and position of that pair.
LEFTMOST_PAIR_SQL = _ENCODE_SQL.format(
    step="""
    WITH neighbours AS (
        SELECT key, id, lead(id) OVER by_key AS next_id, lead(key) OVER by_key AS next_key
        FROM tokens WHERE NOT done WINDOW by_key AS (ORDER BY key)
    ), ranked AS (
        SELECT key >> 32 AS word, next_key, (m.merged::BIGINT << 32) | (key & 4294967295) AS pair
        FROM neighbours a JOIN merges m ON a.id = m.first AND a.next_id = m.second
        WHERE next_key >> 32 = key >> 32
    ), lowest AS (
        SELECT word, min(pair) AS best, arg_min(next_key, pair) AS joined_key FROM ranked GROUP BY word
    )
    SELECT l.word IS NULL, a.key, CASE WHEN a.key & 4294967295 = l.best & 4294967295 THEN (l.best >> 32)::INTEGER ELSE a.id END
    FROM neighbours a LEFT JOIN lowest l ON a.key >> 32 = l.word
    WHERE l.word IS NULL OR a.key != l.joined_key
    """
)

#: One step for each word: occurrences of its lowest pair become one token each from the left, the last of them being the
#: first beside which a lower pair might arise. ``lowering`` has the pairs that rank before one of their own parts.
MANY_PAIRS_SQL = _ENCODE_SQL.format(
    step="""
    WITH neighbours AS (
        SELECT key, id, lead(id) OVER by_key AS next_id, lead(key) OVER by_key AS next_key, row_number() OVER by_key AS n,
            lag(id) OVER by_key AS before_id, lead(id, 2) OVER by_key AS after_id
        FROM tokens WHERE NOT done WINDOW by_key AS (ORDER BY key)
    ), ranked AS (
        SELECT n, key >> 32 AS word, before_id, after_id, m.merged FROM neighbours a JOIN merges m ON a.id = m.first AND a.next_id = m.second
        WHERE next_key >> 32 = key >> 32
    ), lowest AS (
        SELECT word, min(merged) AS best FROM ranked GROUP BY word
    ), hits AS (
        SELECT n, r.word, before_id, after_id, best, n - row_number() OVER (ORDER BY n) AS run FROM ranked r JOIN lowest l ON r.word = l.word AND r.merged = l.best
    ), joined AS (
        SELECT *, row_number() OVER (PARTITION BY word, run ORDER BY n) % 2 = 1 AS joins FROM hits
    ), beside AS (
        SELECT word, n, before_id AS first, best AS second FROM joined WHERE joins
        UNION ALL SELECT word, n, best, after_id FROM joined WHERE joins
        UNION ALL SELECT word, n, best, best FROM joined WHERE joins
    ), stops AS (
        SELECT word, min(n) AS stop FROM beside b JOIN lowering w ON b.first = w.first AND b.second = w.second GROUP BY word
    ), chosen AS (
        SELECT n, best FROM joined j LEFT JOIN stops s ON j.word = s.word WHERE joins AND n <= coalesce(stop, n)
    ), changes AS (
        SELECT n, best FROM chosen UNION ALL SELECT n + 1, NULL FROM chosen
    )
    SELECT l.word IS NULL, a.key, coalesce(c.best, a.id)
    FROM neighbours a LEFT JOIN lowest l ON a.key >> 32 = l.word LEFT JOIN changes c ON a.n = c.n
    WHERE c.n IS NULL OR c.best IS NOT NULL
    """
)


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a ``.tiktoken`` file: one base64 token and its rank per line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}


class RecursiveEncoder:
    """Token ids and decoded bytes of text pieces, computed by recursive queries."""

    def __init__(self, ranks: dict[bytes, int]):
        self._known: dict[str, bytes] = {}
        self._characters = 0
        self._older: dict[str, bytes] = {}
        self._byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = np.array(
            [(ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks],
            np.int32,
        ).reshape(-1, 3)
        self._sql = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        self._create("merges", {"first": pairs[:, 0], "second": pairs[:, 1], "merged": pairs[:, 2]})
        lowering = pairs[pairs[:, 2] < pairs[:, :2].max(axis=1)]
        self._create("lowering", {"first": lowering[:, 0], "second": lowering[:, 1]})
        by_rank = dict(zip(ranks.values(), ranks))
        self._vocabulary = pa.array([by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.binary())

    def _create(self, name: str, columns: dict) -> None:
        self._sql.register("rows_in", pa.table(columns))
        self._sql.execute(f"CREATE TABLE {name} AS SELECT * FROM rows_in")
        self._sql.unregister("rows_in")

    def _encode_words(self, encoded: list[bytes], sql: str) -> list[bytes]:
        if not encoded:
            return []
        lengths = np.array([len(word) for word in encoded])
        ends = np.cumsum(lengths)
        position = np.arange(ends[-1]) - np.repeat(ends - lengths, lengths)
        key = (np.repeat(np.arange(len(encoded), dtype=np.int64), lengths) << 32) | position
        ids = self._byte_ids[np.frombuffer(b"".join(encoded), np.uint8)]
        self._sql.register("symbols", pa.table({"key": key, "id": ids}))
        found = self._sql.sql(sql).fetchnumpy()
        self._sql.unregister("symbols")
        flat = found["id"].astype("<i4").tobytes()
        edges = (4 * np.searchsorted(found["word"], np.arange(len(encoded) + 1))).tolist()
        return [flat[a:b] for a, b in zip(edges, edges[1:])]

    def _results(self, distinct: set[str]) -> dict[str, bytes]:
        encoded = {word: word.encode() for word in distinct}
        results = {}
        for sql, is_long in ((LEFTMOST_PAIR_SQL, False), (MANY_PAIRS_SQL, True)):
            chosen = [word for word, data in encoded.items() if (len(data) > LONG_WORD) == is_long]
            for start in range(0, len(chosen), WORDS_AT_ONCE):
                some = chosen[start : start + WORDS_AT_ONCE]
                results.update(zip(some, self._encode_words([encoded[word] for word in some], sql)))
        return results

    def learn(self, wanted: list[str]) -> dict[str, bytes]:
        """For each piece its ids as little-endian 32-bit integers."""
        if len(self._known) > REMEMBERED_PIECES or self._characters > REMEMBERED_CHARACTERS:
            self._older, self._known, self._characters = self._known, {}, 0
        missing = [piece for piece in wanted if piece not in self._known]
        self._characters += sum(map(len, missing))
        self._known.update({piece: self._older[piece] for piece in missing if piece in self._older})
        new = {piece: words(piece) for piece in missing if piece not in self._known}
        if new:
            results = self._results({word for parts in new.values() for word in parts})
            self._known.update({piece: b"".join(map(results.__getitem__, parts)) for piece, parts in new.items()})
        return self._known

    def columns(self, texts: pa.Array | list[str | None]) -> dict[str, pa.Array]:
        """Arrow columns ``token_ids`` and ``decoded`` for texts; null counts as empty."""
        column = pc.fill_null(pa.array(texts, pa.string()) if isinstance(texts, list) else texts.cast(pa.string()), "")
        text_edges = _edges(column)
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[text_edges[0] : text_edges[-1]]
        text_edges = text_edges - text_edges[0]
        starts = piece_starts(data, text_edges)
        found = _strings(pa.string(), np.append(starts, len(data)), data).dictionary_encode()
        distinct, which = found.dictionary.to_pylist(), found.indices.to_numpy()

        ids = list(map(self.learn(distinct).__getitem__, distinct))
        counts = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        of_pieces = pa.ListArray.from_arrays(_offsets(counts), pa.array(np.frombuffer(b"".join(ids), "<i4"), pa.int32()))
        tokens = of_pieces.take(found.indices).flatten()
        token_edges = _offsets(counts[which])[np.searchsorted(starts, text_edges)]

        decoded = self._vocabulary.take(tokens)
        decoded_data = np.frombuffer(decoded.buffers()[2] or b"", np.uint8)[: len(data)]
        decoded_edges = _edges(decoded)[token_edges]
        if not np.array_equal(decoded_edges, text_edges) or not np.array_equal(decoded_data, data):
            raise RuntimeError("token ids do not decode to their texts")
        return {"token_ids": pa.ListArray.from_arrays(token_edges, tokens), "decoded": _strings(pa.binary(), decoded_edges, decoded_data)}


def _offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)


def _edges(column: pa.Array) -> np.ndarray:
    """Where the values of a text or binary column start in its data, and where the last one ends."""
    if not len(column):
        return np.zeros(1, np.int32)
    return np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]


def _strings(kind: pa.DataType, edges: np.ndarray, data: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(kind, len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(data)])


_ENCODERS: dict[str, RecursiveEncoder] = {}


def encode(df: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (array of int) and ``decoded`` (binary, the ids decoded again) to every row.

    Whole texts are encoded as the tiktoken library does it without special
    tokens. Null and empty texts have no tokens and decode to nothing; columns
    of ``df`` named like the new ones are replaced. The rank file is read on the
    driver and sent to the executors once.
    """
    ranks = df.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def transform(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        if ranks_path not in _ENCODERS:
            _ENCODERS[ranks_path] = RecursiveEncoder(ranks.value)
        return _ENCODERS[ranks_path].columns(batch.column(text))

    return map_text(df, text, "token_ids array<int>, decoded binary", transform)
