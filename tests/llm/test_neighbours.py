import numpy as np

from touchcredit.llm import neighbours, queries


def exact(vectors: dict, k: int, queries_: list) -> dict:
    ids = np.array(sorted(vectors))
    table = np.array([vectors[i] for i in ids], float)
    out = {}
    for q in queries_:
        gaps = np.sqrt(((table - np.array(vectors[q], float)) ** 2).sum(axis=1))
        order = [int(ids[i]) for i in np.lexsort((ids, gaps)) if ids[i] != q]
        out[q] = [(i, gaps[np.searchsorted(ids, i)]) for i in order[:k]]
    return out


def test_recall_on_embeddings(spark, sf_mid):
    rows = {r["vec_id"]: r["embedding"] for r in queries.read(spark, sf_mid, "embeddings").collect()}
    rows = {i: v for i, v in rows.items() if v and any(v) and np.isfinite(v).all()}
    found = {}
    for r in queries.nearest_vectors(spark, sf_mid).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    right = exact(rows, 10, [i for i in rows if i % 100 == 0])
    assert set(found) == set(right)
    hits = sum(len({i for _, i, _ in found[q]} & {i for i, _ in right[q]}) for q in right)
    assert hits / sum(map(len, right.values())) >= 0.9
    for q, listed in found.items():
        assert [rank for rank, *_ in sorted(listed)] == list(range(1, len(listed) + 1))


def test_odd_vectors_shards_and_ties(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 15)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK_ROWS", 3)
    rng = np.random.default_rng(5)
    vectors = {i: rng.normal(size=4).round(1).tolist() for i in range(60)}
    vectors |= {i: [1.0, 1.0, 1.0, 1.0] for i in range(100, 140)}
    odd = {200: None, 201: [0.0] * 4, 202: [float("nan"), 1.0], 203: [float("inf"), 1.0], 204: [None, 1.0, 1.0, 1.0], 205: [], 206: [1.0, 2.0]}
    rows = [*vectors.items(), *odd.items(), (100, [1.0] * 4)]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id bigint, embedding array<double>, rank int")
    found = {}
    for r in neighbours.nearest(table, "vec_id % 10 = 0", k=5).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], round(r["score"], 9)))
    right = exact(vectors, 5, [i for i in vectors if i % 10 == 0])
    assert found == {q: [(i, round(float(gap), 9)) for i, gap in near] for q, near in right.items()}
    assert neighbours.nearest(table.limit(0), "vec_id % 10 = 0").count() == 0


def test_very_large_components(spark):
    rng = np.random.default_rng(6)
    vectors = {i: (rng.normal(size=4) * 1e25).tolist() for i in range(300)}
    table = spark.createDataFrame([*vectors.items()], "vec_id bigint, embedding array<double>")
    found = {}
    for r in neighbours.nearest(table, "vec_id % 20 = 0", k=5).collect():
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
    right = exact(vectors, 5, [i for i in vectors if i % 20 == 0])
    assert sum(len(found[q] & {i for i, _ in near}) for q, near in right.items()) >= 0.9 * 5 * len(right)
