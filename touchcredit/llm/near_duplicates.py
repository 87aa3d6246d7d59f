"""Groups of nearly equal documents.

Documents are compared as sets of word shingles. Copies with equal sets are one
class and go on as one row. Each class gets a signature of ``SYMBOLS`` MinHash
values of 16 bits; two signatures differ in about (1 - similarity) of them. All
pairs of signatures within ``radius`` are found by a multi-index join: the
symbols are cut into radius // 2 + 1 chunks, so by the pigeonhole principle some
chunk differs in one symbol at most, and leaving out each symbol of a chunk in
turn gives keys of which such a pair shares one.

Classes whose signatures connect form a family. Inside families the full shingle
sets decide about every link. Both steps keep only links that connect new
members. Large groups are worked through in bounded blocks that share a few
representatives; only what these leave unconnected is compared with everyone.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.llm.components import components, links_in_groups, spanning_links
from touchcredit.llm.pieces import map_text
from touchcredit.sources.sinks import materialize

SYMBOLS = 64
#: Signatures compared at once, and shingles compared at once.
BLOCK_SIGNATURES = 4_096
BLOCK_SHINGLES = 1_000_000
#: Up to so many rows of family members are broadcast to the documents; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000

#: Fixed random odd numbers: one row for the hash functions, one for a symbol's place, one for the symbol left out.
_FACTORS, _PLACES, _SALTS = np.random.default_rng(20240229).integers(0, 2**63, (3, SYMBOLS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def radius(similarity: float) -> int:
    """Signature distance that pairs of this similarity stay within but for about one in 100,000."""
    return math.ceil(SYMBOLS * (1 - similarity) + 4.3 * math.sqrt(SYMBOLS * similarity * (1 - similarity)))


class WordHashes:
    """64-bit hashes of words, remembered per worker."""

    def __init__(self) -> None:
        self._known: dict[bytes, int] = {}

    def __call__(self, words: list[bytes]) -> np.ndarray:
        known = self._known
        if len(known) > 1_000_000:
            known.clear()
        for word in set(words).difference(known):
            known[word] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


_WORD_HASHES = WordHashes()


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; A-Z count as a-z, words end at ASCII white space.

    A text of fewer words is one shingle; null and texts without words have none.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = _WORD_HASHES(words)
    runs = max(1, len(words) - size + 1)
    total = np.full(runs, min(size, len(words)), np.uint64)
    for i in range(min(size, len(words))):
        total = _mixed(total * np.uint64(31) + hashes[i : i + runs])
    return np.unique(total)


def signature(shingles: np.ndarray) -> np.ndarray:
    """``SYMBOLS`` MinHash values of 16 bits."""
    lowest = np.full(SYMBOLS, 2**64 - 1, np.uint64)
    for start in range(0, len(shingles), 4096):
        lowest = np.minimum(lowest, (shingles[start : start + 4096, None] * _FACTORS).min(axis=0))
    return (_mixed(lowest) >> np.uint64(48)).astype(np.uint16)


def chunk_keys(signatures: np.ndarray, chunks: int) -> np.ndarray:
    """For each signature one key per symbol: the hash of the symbol's chunk without that symbol."""
    terms = _mixed(signatures.astype(np.uint64) * np.uint64(SYMBOLS) + np.arange(SYMBOLS, dtype=np.uint64)) * _PLACES
    keys = np.empty_like(terms)
    for part in np.array_split(np.arange(SYMBOLS), chunks):
        keys[:, part] = terms[:, part].sum(axis=1, dtype=np.uint64)[:, None] - terms[:, part]
    return _mixed(keys + _SALTS).view(np.int64)


def _fingerprints(documents: DataFrame, size: int) -> DataFrame:
    def transform(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        sets = [shingle_set(text, size) for text in batch.column("text").to_pylist()]
        return {
            "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "set_digest": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
            "signature": pa.array([signature(s).tobytes() if len(s) else None for s in sets], pa.binary()),
        }

    read = documents.select(F.col("doc_id").cast("bigint").alias("id"), (F.length("text") / 6 + 1).alias("weight"), "text")
    return map_text(read, "text", "n_shingles bigint, set_digest binary, signature binary", transform).drop("text")


def _with_keys(classes: DataFrame, chunks: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                signatures = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(-1, SYMBOLS)
                ids = np.repeat(batch.column("id").to_numpy(), SYMBOLS)
                yield pa.RecordBatch.from_arrays([pa.array(chunk_keys(signatures, chunks).ravel()), pa.array(ids)], ["key", "id"])

    return classes.select("id", "signature").mapInArrow(run, "key bigint, id bigint")


def _connecting(rows: DataFrame, value: str, near: Callable) -> DataFrame:
    """Connecting links (a, b) in each pair of a group's blocks; ``near`` makes the comparison from the rows' values."""

    def run(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        links = spanning_links(len(ids), near(table.column(value).to_pylist())) if len(ids) > 1 else []
        a, b = ([int(ids[pair[side]]) for pair in links] for side in (0, 1))
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return rows.groupBy("group", "first", "second").applyInArrow(run, "a bigint, b bigint")


def _signatures_within(limit: int) -> Callable:
    def near(values: list[bytes]) -> Callable[[int, np.ndarray], np.ndarray]:
        signatures = np.frombuffer(b"".join(values), np.uint16).reshape(-1, SYMBOLS)
        return lambda i, rest: (signatures[rest] != signatures[i]).sum(axis=1) <= limit

    return near


def _sets_alike(size: int, percent: int) -> Callable:
    def near(texts: list[str]) -> Callable[[int, np.ndarray], np.ndarray]:
        sets = [shingle_set(text, size) for text in texts]
        sizes = np.array([len(s) for s in sets])
        names, numbered = np.unique(np.concatenate(sets), return_inverse=True)
        ends = np.cumsum(sizes)
        starts, member = ends - sizes, np.zeros(len(names), bool)

        def alike(i: int, rest: np.ndarray) -> np.ndarray:
            own = numbered[starts[i] : ends[i]]
            member[own] = True
            shared = np.add.reduceat(member[numbered], starts, dtype=np.int64)[rest]
            member[own] = False
            return 100 * shared >= percent * (sizes[i] + sizes[rest] - shared)

        return alike

    return near


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    Two documents are linked when 100 times the shingles they share is at least
    ``percent`` times the shingles of both; ``component_id`` is the smallest
    doc_id reachable over links. A document without words or text is linked with
    nothing, and so is one with a null id, whose component is null. Rows that
    repeat a doc_id count as one document. ``doc_id`` is a whole number.
    """
    limit = radius(percent / 100)
    prints = materialize(_fingerprints(documents, shingle_words))
    worded = prints.where("id IS NOT NULL AND set_digest IS NOT NULL")
    classes = materialize(worded.groupBy("set_digest").agg(F.min("id").alias("id"), F.min("signature").alias("signature"), F.min_by("weight", "id").alias("weight")))

    same_key = Window.partitionBy("key")
    shared = (
        _with_keys(classes, limit // 2 + 1)
        .withColumn("members", F.count("*").over(same_key))
        .where("members > 1")
        .withColumn("who", F.bit_xor(F.xxhash64("id")).over(same_key))
        .withColumn("first_key", F.min("key").over(Window.partitionBy("members", "who")))
        .where("key = first_key")  # many keys bring the same members together; one of them is enough
        .select(F.col("key").alias("group"), "id", F.lit(1).alias("weight"), F.ceil(F.col("members") / BLOCK_SIGNATURES).alias("blocks"))
    )

    def compare_signatures(rows: DataFrame) -> DataFrame:
        return _connecting(rows.join(classes.select("id", "signature"), "id"), "signature", _signatures_within(limit))

    families = components(links_in_groups(shared, BLOCK_SIGNATURES, compare_signatures))
    members = materialize(families.join(classes.select("id", "weight"), "id").withColumnRenamed("component", "group"))
    blocks = members.groupBy("group").agg(F.ceil(F.sum("weight") / BLOCK_SHINGLES).alias("blocks"))

    def compare_texts(rows: DataFrame) -> DataFrame:
        rows = materialize(rows)
        texts = documents.select(F.col("doc_id").cast("bigint").alias("id"), "text")
        met = texts.join(F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows, "id")
        return _connecting(met, "text", _sets_alike(shingle_words, percent))

    links = components(links_in_groups(members.join(blocks, "group"), BLOCK_SHINGLES, compare_texts))

    of_class = classes.join(links, "id", "left").select("set_digest", F.coalesce("component", "id").alias("component"))
    return prints.join(of_class, "set_digest", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component", "id").alias("component_id")
    )


def keep_one_of_each(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies: of each group the one with the smallest doc_id stays, with all its columns.

    Rows with a null id stay; of rows that repeat a doc_id one stays.
    """
    groups = near_duplicate_groups(documents, shingle_words, percent)
    gone = groups.where("doc_id != component_id").select("doc_id").distinct()
    named = documents.where("doc_id IS NOT NULL").join(gone, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return named.unionByName(documents.where("doc_id IS NULL"))
