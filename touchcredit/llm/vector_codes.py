"""Vectors as short codes: each part of a vector is replaced by the number of its nearest codebook entry.

All arithmetic is on whole numbers, so codes and codebooks do not depend on how rows
are spread over tasks. A round of learning is one pass over the vectors: every task
adds up the parts it assigned to each entry, and Spark adds up the tasks' sums.

The nearest entry is found in a tree. A node holds a few entries as split points and
hands each other entry to its nearest one. It stores the least and greatest distance
from every split point to each child's entries. A child is skipped only if these and the
triangle inequality put all of it strictly beyond the best entry so far, with distances
rounded against skipping. Squared distances in whole numbers decide between the entries met, ties by
the lower number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A vector's component x counts as the whole number floor(SCALE * x).
SCALE = 1024
PARTS, ENTRIES, ROUNDS = 4, 256, 4

_SPLITS = 8
#: More than the relative error of a square root taken in double precision.
_ROUNDING = 1e-12
_FAR = np.iinfo(np.int64).max


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of every row of ``a`` to every row of ``b``, exact in whole numbers."""
    return (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)


@dataclass
class Node:
    """Split points, their entry numbers, and for each a child with its range of distances to all split points."""

    points: np.ndarray
    numbers: np.ndarray
    children: list[Node | None]
    nearest: np.ndarray
    farthest: np.ndarray


def _grow(points: np.ndarray, numbers: np.ndarray) -> Node:
    chosen, gap = [0], squared(points, points[:1])[:, 0]
    while len(chosen) < min(_SPLITS, len(points)):
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, squared(points, points[chosen[-1:]])[:, 0])
    rest = np.setdiff1d(np.arange(len(points)), chosen)
    splits = points[chosen]
    distance = np.sqrt(squared(splits, points[rest]).astype(float))
    owner = distance.argmin(0) if len(rest) else rest
    ranges = np.zeros((2, len(chosen), len(chosen)))
    children: list[Node | None] = []
    for child in range(len(chosen)):
        own = owner == child
        children.append(_grow(points[rest[own]], numbers[rest[own]]) if own.any() else None)
        if own.any():
            ranges[:, :, child] = distance[:, own].min(1) * (1 - _ROUNDING), distance[:, own].max(1) * (1 + _ROUNDING)
    return Node(splits, numbers[chosen], children, *ranges)


class Tree:
    """Nearest entries of one codebook. Of equal entries only the first can ever be nearest, so the tree holds that one."""

    def __init__(self, entries: np.ndarray):
        points, first = np.unique(entries, axis=0, return_index=True)
        self.root = _grow(points, first)

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry number and squared distance for every row of ``queries``."""
        gap, number = np.full(len(queries), _FAR), np.full(len(queries), _FAR)
        self._visit(self.root, queries, np.arange(len(queries)), gap, number)
        return number, gap

    def _visit(self, node: Node, queries: np.ndarray, rows: np.ndarray, gap: np.ndarray, number: np.ndarray) -> None:
        squares = squared(queries[rows], node.points)
        least = squares.min(1)
        winner = np.where(squares == least[:, None], node.numbers, _FAR).min(1)
        better = (least < gap[rows]) | ((least == gap[rows]) & (winner < number[rows]))
        gap[rows[better]], number[rows[better]] = least[better], winner[better]
        distance, own = np.sqrt(squares.astype(float)), squares.argmin(1)
        low, high = distance * (1 - _ROUNDING), distance * (1 + _ROUNDING)
        for near in (True, False):  # the child of the nearest split point first: it tightens the bound for the others
            for i, child in enumerate(node.children):
                if child is None:
                    continue
                open_rows = np.flatnonzero((own == i) == near)
                reach = np.sqrt(gap[rows[open_rows]].astype(float))[:, None] * (1 + _ROUNDING)
                beyond = (low[open_rows] - reach > node.farthest[:, i]) | (high[open_rows] + reach < node.nearest[:, i])
                open_rows = open_rows[~beyond.any(1)]
                if len(open_rows):
                    self._visit(child, queries, rows[open_rows], gap, number)


def _whole_numbers(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * SCALE).astype(np.int64).reshape(len(column), -1)


def _cuts(length: int, parts: int) -> list[slice]:
    """``parts`` consecutive slices of a vector, of equal size where the length allows it."""
    edges = [length * i // parts for i in range(parts + 1)]
    return [slice(a, b) for a, b in zip(edges, edges[1:])]


@dataclass
class Codebooks:
    """The entries of every part, as rows of whole numbers, for vectors of one length."""

    length: int
    entries: list[np.ndarray]

    def digest(self) -> str:
        """SHA-256 of all entries' numbers by part, entry and position, joined by commas."""
        numbers = (str(x) for part in self.entries for x in part.ravel().tolist())
        return hashlib.sha256(",".join(numbers).encode()).hexdigest()


def codable(vectors: DataFrame, length: int | None = None) -> DataFrame:
    """Rows whose ``embedding`` has only finite components, and ``length`` of them if that is given.

    Vectors without components and those with numbers so large that a squared distance
    might not fit 64 bits are left out.
    """
    size = F.size("embedding")
    limit = F.sqrt(F.lit(2.0**61) / F.greatest(size, F.lit(1))) / SCALE - 1
    bounded = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < limit))
    usable = F.coalesce(bounded & (size > 0), F.lit(False))
    return vectors.where(usable if length is None else usable & (size == length))


def _assigned(columns: pa.Array, books: Codebooks, trees: Sequence[Tree]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each part: the vectors' numbers, their nearest entries and squared distances."""
    numbers = _whole_numbers(columns)
    for cut, tree in zip(_cuts(books.length, len(trees)), trees):
        part = np.ascontiguousarray(numbers[:, cut])
        yield part, *tree.nearest(part)


def _sums(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """How many parts each entry got and their componentwise sums: rows (part, entry, n, position, total)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [Tree(entries) for entries in books.entries]
        counts = [np.zeros(len(entries), np.int64) for entries in books.entries]
        totals = [np.zeros_like(entries) for entries in books.entries]
        for batch in batches:
            if batch.num_rows:
                for i, (part, entry, _) in enumerate(_assigned(batch.column("embedding"), books, trees)):
                    counts[i] += np.bincount(entry, minlength=len(counts[i]))
                    np.add.at(totals[i], entry, part)
        for i, (count, total) in enumerate(zip(counts, totals)):
            used = np.flatnonzero(count)
            columns = [np.full(len(used), i, np.int32), used.astype(np.int32), count[used]]
            sums = pa.array(total[used].tolist(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), sums], ["part", "entry", "n", "totals"])

    each = vectors.select("embedding").mapInArrow(run, "part int, entry int, n bigint, totals array<bigint>")
    placed = each.select("part", "entry", "n", F.posexplode("totals").alias("position", "total"))
    return placed.groupBy("part", "entry", "position").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))


def learn(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks | None:
    """Codebooks of ``vectors`` (vec_id, embedding); None if no vector can be coded.

    They start as the parts of the vectors with the smallest ids, repeated ids by their
    components. Each round assigns every vector's parts to their nearest entries and
    replaces each entry by the rounded-down mean of its parts. Vectors of another length
    than the most frequent one (the shorter of equally frequent ones) take no part.
    A codebook has at most 256 entries, as many as a byte can number.
    """
    if not 0 < entries <= 256:
        raise ValueError(f"a codebook has 1 to 256 entries, not {entries}")
    lengths = codable(vectors).groupBy(F.size("embedding").alias("length")).count()
    most = lengths.orderBy(F.desc("count"), "length").first()
    if most is None:
        return None
    own = codable(vectors, most["length"]).select("vec_id", "embedding")
    first = own.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries)
    start = _whole_numbers(pa.array([row["embedding"] for row in first.collect()], pa.list_(pa.float64())))
    books = Codebooks(most["length"], [np.ascontiguousarray(start[:, cut]) for cut in _cuts(most["length"], parts)])
    for _ in range(rounds):
        # One row per component of the codebooks, however many vectors there are.
        for part, entry, position, n, total in _sums(own, books).collect():
            books.entries[part][entry, position] = total // n
    return books


def encode(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """Add ``code`` (one byte a part, the entry's number) and ``error`` (squared distances to the entries, summed).

    Only the rows that the codebooks can code are returned. Columns of ``vectors`` with
    the added names are replaced, others stay.
    """
    rows = codable(vectors, books.length).drop("code", "error")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [Tree(entries) for entries in books.entries]
        for batch in batches:
            if batch.num_rows:
                found = [(entry, gap) for _, entry, gap in _assigned(batch.column("embedding"), books, trees)]
                codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
                added = [pa.array([row.tobytes() for row in codes], pa.binary()), pa.array(sum(gap for _, gap in found))]
                yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "code", "error"])

    schema = rows.select("*", F.lit(b"").alias("code"), F.lit(0).cast("bigint").alias("error")).schema
    return rows.mapInArrow(run, schema)
