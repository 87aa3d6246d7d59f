"""Cutting texts into pieces that a byte-level tokenizer treats independently.

The tokenizers split a text by ``SPLIT_PATTERN`` and merge bytes inside each
match only. A single space between two visible characters always starts a new
match, so a text may be cut before such spaces and every distinct piece needs
to be tokenized once, however often it occurs.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: The split pattern of the byte-level vocabularies: contractions, then runs of
#: letters, digits or other symbols with one leading space, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_WORDS = regex.compile(SPLIT_PATTERN)
_WHITE_RUN = re.compile(r"\s\s")
#: A lone surrogate cannot occur in valid text, so it is free to mark the cuts.
_CUT = "\ud800"


def words(text: str) -> list[str]:
    """The matches of the split pattern, which together make up the whole text."""
    return _WORDS.findall(text)


def pieces(text: str | None) -> list[str]:
    """Consecutive pieces of ``text``; their tokens in order are the text's tokens. Null and empty: none."""
    if not text:
        return []
    if _WHITE_RUN.search(text):
        return words(text)
    cut = text.replace(" ", _CUT + " ").split(_CUT)
    return cut if cut[0] else cut[1:]


#: Bytes that may begin a white space character; a space before any other byte starts a match of the split pattern.
_MAY_BE_WHITE = np.isin(np.arange(256), [*range(33), 0xC2, 0xE1, 0xE2, 0xE3])


def piece_starts(data: np.ndarray, text_edges: np.ndarray) -> np.ndarray:
    """Where pieces start in the UTF-8 ``data`` of many texts, whose edges are given; like ``pieces``, for all texts at once."""
    spaces = np.flatnonzero(data[:-1] == 32)
    cuts = spaces[~_MAY_BE_WHITE[data[spaces + 1]]]
    starts = np.zeros(len(data) + 1, bool)
    starts[cuts] = True
    starts[text_edges[1:] - 1] = False  # what follows belongs to the next text
    starts[text_edges] = True
    return np.flatnonzero(starts[:-1])


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """``batch`` in consecutive slices of about ``max_bytes`` of text each, a longer text alone in its slice."""
    start, size = 0, 0
    for i, n in enumerate(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()):
        if size and size + n > max_bytes:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += n
    if start < batch.num_rows:
        yield batch.slice(start)


def map_text(df: DataFrame, column: str, schema: str, transform: Callable[[pa.RecordBatch], dict[str, pa.Array]]) -> DataFrame:
    """Add the columns of ``schema`` that ``transform`` makes from slices of ``df``.

    Columns of ``df`` with the same names are replaced. ``column`` is the text
    column that bounds the size of a slice.
    """
    added = T.StructType.fromDDL(schema)
    kept = df.drop(*added.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, column):
                new = transform(part)
                yield pa.RecordBatch.from_arrays([*part.columns, *new.values()], [*part.schema.names, *new])

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, *added.fields]))
