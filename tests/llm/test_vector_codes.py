import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra import numpy as arrays

from touchcredit.llm import queries, vector_codes


def assign(part: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    gaps = ((part[:, None] - entries[None]) ** 2).sum(2)
    return gaps.argmin(1), gaps.min(1)


def brute_force(vectors: dict, parts: int, n_entries: int, rounds: int):
    """Codes, errors and codebooks found by comparing everything with everything."""
    kept = {i: v for i, v in sorted(vectors.items()) if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    numbers = np.floor(np.array(list(kept.values()), float) * 1024).astype(np.int64)
    cut = np.split(numbers, parts, axis=1)
    books = [part[:n_entries].copy() for part in cut]
    for _ in range(rounds):
        for part, book in zip(cut, books):
            nearest, _ = assign(part, book)
            for entry in set(nearest.tolist()):
                mine = part[nearest == entry]
                book[entry] = mine.sum(0) // len(mine)
    found = [assign(part, book) for part, book in zip(cut, books)]
    codes = ["".join(f"{found[p][0][i]:02x}" for p in range(parts)) for i in range(len(kept))]
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()
    return dict(zip(kept, zip(codes, sum(gap for _, gap in found).tolist()))), digest


def test_whole_table(spark, sf_small):
    rows = queries.read(spark, sf_small, "embeddings").collect()
    right, digest = brute_force({r["vec_id"]: r["embedding"] for r in rows}, 4, 256, 4)
    labels = {r["vec_id"]: r["label"] for r in rows}
    by_label = {}
    for i, (_, error) in right.items():
        by_label[labels[i]] = by_label.get(labels[i], 0) + error
    found = {r["vec_id"]: tuple(r)[1:] for r in queries.coded_vectors(spark, sf_small).collect()}
    assert found == {i: (code, error, by_label[labels[i]], digest) for i, (code, error) in right.items()}


small = arrays.arrays(np.int64, st.tuples(st.integers(1, 40), st.just(2)), elements=st.integers(-4, 4))


@settings(deadline=None)
@given(small, small)
def test_nearest_entry_with_many_ties(entries, asked):
    number, gap = vector_codes.Tree(entries).nearest(asked)
    right = assign(asked, entries)
    assert number.tolist() == right[0].tolist() and gap.tolist() == right[1].tolist()


def test_nearest_of_large_numbers():
    draw = np.random.default_rng(3)
    entries, asked = draw.integers(-(2**28), 2**28, (256, 3)), draw.integers(-(2**28), 2**28, (500, 3))
    number, gap = vector_codes.Tree(entries).nearest(asked)
    right = assign(asked, entries)
    assert number.tolist() == right[0].tolist() and gap.tolist() == right[1].tolist()


def test_odd_vectors(spark, tmp_path):
    good = {i: [i / 7, -i / 3, 1.5, i % 2 / 5, 0.0, -1e-9] for i in range(20)}
    odd = {30: None, 31: [], 32: [1.0] * 5 + [None], 33: [float("nan")] * 6, 34: [float("inf")] * 6, 35: [1e30] * 6, 36: [1.0, 2.0]}
    rows = [(i, v, None if i % 3 else 1, "x") for i, v in [*good.items(), *odd.items()]]
    table = spark.createDataFrame([*rows, rows[0]], "vec_id bigint, embedding array<double>, label int, code string")
    books = vector_codes.learn(table.dropDuplicates(["vec_id"]), parts=3, entries=4, rounds=2)
    right, digest = brute_force(good, 3, 4, 2)
    assert books.digest() == digest
    coded = vector_codes.encode(table, books).collect()
    assert len(coded) == 21 and {r["vec_id"]: (r["code"].hex(), r["error"]) for r in coded} == right
    assert vector_codes.learn(table.limit(0)) is None
    with pytest.raises(ValueError):
        vector_codes.learn(table, entries=257)
    table.where("vec_id > 29").drop("code").write.parquet(str(tmp_path / "embeddings.parquet"))
    assert {r["vec_id"] for r in queries.coded_vectors(spark, str(tmp_path)).collect()} == {36}
    table.limit(0).write.parquet(str(tmp_path / "none" / "embeddings.parquet"))
    assert queries.coded_vectors(spark, str(tmp_path / "none")).count() == 0
