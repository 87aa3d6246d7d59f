"""Approximate nearest neighbours with one small-world graph per shard.

Equal vectors are indexed once. The distinct vectors are dealt into shards; each
shard gets a hierarchical navigable small-world graph, stored as one row of flat
arrays. Every block of queries searches every shard, and the shards' nearest are
merged per query with exact distances.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.sources.sinks import materialize

SHARD_ROWS = 5_000
QUERY_BLOCK_ROWS = 5_000
LINKS = 12
BEAM = 64


class Graph:
    """A navigable graph over the rows of ``vectors``: level 0 has everyone, each next level a random part.

    ``links`` holds one array (row, slot) per level, -1 for free slots.
    """

    def __init__(self, vectors: np.ndarray, links: list[np.ndarray] | None = None, entry: int = 0):
        self.vectors, self.links, self.entry = vectors, links or [], entry

    @classmethod
    def build(cls, vectors: np.ndarray, slots: int = LINKS, beam: int = BEAM) -> Graph:
        """Insert all vectors one after the other."""
        n = len(vectors)
        levels = (-np.log(1 - np.random.default_rng(n).random(n)) / np.log(slots)).astype(int)
        levels[:1] = levels.max(initial=0)
        graph = cls(vectors, [np.full((n, slots * (2 if level == 0 else 1)), -1, np.int32) for level in range(levels.max(initial=0) + 1)])
        for row in range(1, n):
            graph._insert(row, levels[row], slots, beam)
        return graph

    def _distance(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        gap = self.vectors[rows] - query
        return np.einsum("ij,ij->i", gap, gap)

    def _search_level(self, query: np.ndarray, level: int, start: list[tuple[float, int]], beam: int) -> list[tuple[float, int]]:
        links, seen = self.links[level], {row for _, row in start}
        open_rows, best = list(start), [(-distance, row) for distance, row in start]
        heapq.heapify(open_rows)
        heapq.heapify(best)
        while open_rows:
            distance, row = heapq.heappop(open_rows)
            if len(best) >= beam and distance > -best[0][0]:
                break
            new = [other for other in links[row].tolist() if other >= 0 and other not in seen]
            if not new:
                continue
            seen.update(new)
            for gap, other in zip(self._distance(query, np.array(new)).tolist(), new):
                if len(best) < beam or gap < -best[0][0]:
                    heapq.heappush(open_rows, (gap, other))
                    heapq.heappush(best, (-gap, other))
                    if len(best) > beam:
                        heapq.heappop(best)
        return sorted((-distance, row) for distance, row in best)

    def _spread(self, near: list[tuple[float, int]], slots: int) -> list[int]:
        """Neighbours in different directions first: a row closer to a chosen one than to the centre waits."""
        chosen: list[int] = []
        waiting = []
        for distance, row in near:
            if len(chosen) == slots:
                break
            close = chosen and self._distance(self.vectors[row], np.array(chosen)).min() < distance
            (waiting if close else chosen).append(row)
        return (chosen + waiting)[:slots]

    def _insert(self, row: int, top: int, slots: int, beam: int) -> None:
        query = self.vectors[row]
        near = [(float(self._distance(query, np.array([self.entry]))[0]), self.entry)]
        for level in range(len(self.links) - 1, -1, -1):
            near = self._search_level(query, level, near, beam if level <= top else 1)
            if level > top:
                continue
            links = self.links[level]
            chosen = self._spread(near, slots)
            links[row, : len(chosen)] = chosen
            for other in chosen:
                free = np.flatnonzero(links[other] < 0)
                if len(free):
                    links[other, free[0]] = row
                    continue
                all_links = np.append(links[other], row)
                gaps = self._distance(self.vectors[other], all_links)
                links[other] = self._spread(sorted(zip(gaps.tolist(), all_links.tolist())), links.shape[1])

    def search(self, query: np.ndarray, k: int, beam: int = BEAM) -> list[int]:
        """About the k nearest rows, nearest first."""
        near = [(float(self._distance(query, np.array([self.entry]))[0]), self.entry)]
        for level in range(len(self.links) - 1, 0, -1):
            near = self._search_level(query, level, near, 1)
        return [row for _, row in self._search_level(query, 0, near, max(beam, k))[:k]]


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(flat), -1)


def usable(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, vector of doubles) that can be compared: no null, zero or non-finite vectors."""
    each = vectors.where("vec_id IS NOT NULL").select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return each.where(F.coalesce(finite, F.lit(False)) & F.exists("vector", lambda x: x != 0))


def nearest(vectors: DataFrame, is_query: str, k: int = 10) -> DataFrame:
    """The k nearest rows (Euclidean) of every query: query_id, rank from 1, vec_id, score (the distance).

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on
    ``vec_id``. A query is no candidate of its own; ties go to the smaller id.
    Null, zero and non-finite vectors take no part, and vectors are compared
    with those of their own length only. A repeated row counts once.
    """
    rows = usable(vectors).distinct()
    # Of equal vectors only the k + 1 smallest ids can be among any query's nearest k.
    rank = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    distinct = materialize(
        rows.withColumn("_n", rank)
        .where(F.col("_n") <= k + 1)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    )
    shards = max(1, -(-distinct.count() // SHARD_ROWS))
    placed = distinct.withColumn("length", F.size("vector")).withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)))
    index = materialize(placed.groupBy("length", "shard").applyInArrow(_build_shard, _INDEX))

    queries = rows.where(is_query).select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), F.size("vector").alias("length"))
    blocks = max(1, -(-queries.count() // QUERY_BLOCK_ROWS))
    dealt = queries.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)))
    shard_names = index.select(F.col("length").alias("length"), F.col("shard").alias("asked_shard"))
    asked = dealt.join(shard_names, "length").groupBy("length", "asked_shard", "block")
    indexed = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>")))
    found = asked.cogroup(indexed.groupBy("length", "shard", "block")).applyInArrow(lambda q, i: _search_shard(q, i, k + 1), _FOUND)

    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.select("query_id", "score", F.explode("ids").alias("vec_id"))
        .where("vec_id != query_id")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


_INDEX = "length int, shard bigint, vectors array<double>, ids array<array<bigint>>, links array<binary>"
_FOUND = "query_id bigint, score double, ids array<bigint>"


def _build_shard(key: tuple, table: pa.Table) -> pa.Table:
    ids = table.column("ids").to_pylist()
    order = sorted(range(len(ids)), key=ids.__getitem__)  # a repeated task builds the same graph
    vectors = _matrix(table.column("vector"), np.float64)[order]
    graph = Graph.build(vectors)
    row = {
        "length": [key[0].as_py()],
        "shard": [key[1].as_py()],
        "vectors": [vectors.ravel()],
        "ids": [[ids[i] for i in order]],
        "links": [[level.tobytes() for level in graph.links]],
    }
    kinds = (pa.int32(), pa.int64(), pa.list_(pa.float64()), pa.list_(pa.list_(pa.int64())), pa.list_(pa.binary()))
    return pa.table({name: pa.array(value, kind) for (name, value), kind in zip(row.items(), kinds)})


def _search_shard(queries: pa.Table, index: pa.Table, k: int) -> pa.Table:
    ids, scores, members = [], [], []
    if len(queries) and len(index):
        shard = index.slice(0, 1)
        known = shard.column("ids")[0].as_py()
        vectors = _matrix(shard.column("vectors"), np.float64).reshape(len(known), -1)
        links = [np.frombuffer(level, np.int32).reshape(len(known), -1) for level in shard.column("links")[0].as_py()]
        graph = Graph(vectors, links)
        for query_id, query in zip(queries.column("query_id").to_pylist(), _matrix(queries.column("query"), np.float64)):
            for row in graph.search(query, k):
                ids.append(query_id)
                scores.append(float(np.sqrt(((vectors[row] - query) ** 2).sum())))
                members.append(known[row])
    return pa.table({"query_id": pa.array(ids, pa.int64()), "score": pa.array(scores, pa.float64()), "ids": pa.array(members, pa.list_(pa.int64()))})
