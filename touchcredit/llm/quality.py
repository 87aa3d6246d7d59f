"""Quality scores of documents from boosted trees over text statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.llm import boosting
from touchcredit.llm.pieces import map_text

#: Labelled documents the trees are fitted on; more labels are thinned by a hash of the id.
TRAINING_ROWS = 20_000

_KINDS = ("lower", "upper", "digit", "space", "newline", "sentence", "symbol", "other")
STATISTICS = (
    *(f"share_{kind}" for kind in _KINDS),
    "log_bytes",
    "word_length",
    "distinct_words",
    "distinct_lines",
    "line_words",
    "capital_words",
    "sentence_ends_per_word",
)


def _byte_kinds() -> np.ndarray:
    kind = np.full(256, _KINDS.index("other"), np.int64)
    for name, members in (
        ("symbol", bytes(range(33, 127))),
        ("lower", b"abcdefghijklmnopqrstuvwxyz"),
        ("upper", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        ("digit", b"0123456789"),
        ("space", b" \t"),
        ("newline", b"\r\n"),
        ("sentence", b".,;:!?'\"()-"),
    ):
        kind[list(members)] = _KINDS.index(name)
    return kind


_BYTE_KINDS = _byte_kinds()


def statistics(texts: list[str | None]) -> np.ndarray:
    """One row of ``STATISTICS`` per whole text; null counts as empty, whose statistics are all 0."""
    rows = np.zeros((len(texts), len(STATISTICS)))
    for row, text in zip(rows, texts):
        if not text:
            continue
        data = np.frombuffer(text.encode(), np.uint8)
        counts = np.bincount(_BYTE_KINDS[data], minlength=len(_KINDS))
        words, lines = text.split(), text.split("\n")
        n = max(len(words), 1)
        row[: len(_KINDS)] = counts / len(data)
        row[len(_KINDS) :] = (
            np.log(len(data)),
            sum(map(len, words)) / n,
            len(set(words)) / n,
            len(set(lines)) / len(lines),
            n / len(lines),
            sum(map(str.isupper, words)) / n,
            counts[_KINDS.index("sentence")] / n,
        )
    return rows


def fit(documents: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> boosting.Forest:
    """Learn from ``labels`` (doc_id, quality 1 or 0) which statistics mark good documents.

    At most ``max_rows`` labelled documents, those with the smallest hash of
    their id, are read for fitting; their statistics are computed on the
    executors. Rows with a null id or another label are left out.
    """
    chosen = (
        labels.where("doc_id IS NOT NULL AND quality IN (0, 1)")
        .select("doc_id", F.col("quality").alias("_label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "_label")
        .limit(max_rows)
    )
    wanted = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    measured = map_text(wanted, "text", "row array<double>", lambda batch: {"row": _as_lists(batch)}).select("doc_id", "_label", "row")
    found = sorted(measured.collect(), key=lambda r: (r["doc_id"], r["_label"], r["row"]))
    rows = np.array([r["row"] for r in found]).reshape(-1, len(STATISTICS))
    return boosting.fit(rows, np.array([r["_label"] for r in found], float))


def _as_lists(batch: pa.RecordBatch) -> pa.Array:
    return pa.array(list(statistics(batch.column("text").to_pylist())), pa.list_(pa.float64()))


def score(documents: DataFrame, forest: boosting.Forest) -> DataFrame:
    """Add ``score`` (0 to 1, higher: better text) to every document, read from its whole text alone.

    Null and empty texts get the score of all-zero statistics. Other columns
    stay; one named ``score`` is replaced.
    """
    return map_text(
        documents,
        "text",
        "score double",
        lambda batch: {"score": pa.array(forest.probability(statistics(batch.column("text").to_pylist())))},
    )
