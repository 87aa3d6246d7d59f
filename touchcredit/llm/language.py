"""Language of texts and of the passages inside them.

Every word gets a score per language from its letter sequences. The script of
its letters first narrows the languages down to those written in it. A Viterbi
pass over the words with a penalty for every change of language then labels
whole spans, so a stray loan word does not split a sentence but a passage in
another language is found.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.llm.pieces import map_text

#: Documents the letter statistics are learned from, per language; more are thinned by a hash of the id.
TRAINING_ROWS_PER_LANGUAGE = 1_500
#: What a change of language costs, in units of log chance.
SWITCH_PENALTY = 12.0
#: Parts that the documents of a language are ranked in before the best of all parts are.
_SAMPLE_PARTS = 64
UNDETERMINED = "und"
_BUCKETS = 1 << 16
#: Letters without white space between them are learned from in pieces of at most so many.
_PIECE_LETTERS = 40
#: Words whose scores a task remembers; beyond it the memory is emptied, results stay the same.
_REMEMBERED_WORDS = 500_000

#: First code points of the letter ranges of common scripts, in ascending order.
SCRIPT_STARTS = (
    (0x0041, "Latin"),
    (0x0370, "Greek"),
    (0x0400, "Cyrillic"),
    (0x0530, "Armenian"),
    (0x0590, "Hebrew"),
    (0x0600, "Arabic"),
    (0x0900, "Devanagari"),
    (0x0980, "Indic"),
    (0x0E00, "Thai"),
    (0x0E80, "Southeast Asian"),
    (0x10A0, "Georgian"),
    (0x1100, "Hangul"),
    (0x1200, "Ethiopic"),
    (0x1780, "Khmer"),
    (0x1E00, "Latin"),
    (0x1F00, "Greek"),
    (0x3040, "Kana"),
    (0x3400, "Han"),
    (0xAC00, "Hangul"),
    (0xD7B0, "Other"),
)
_STARTS = [start for start, _ in SCRIPT_STARTS]
_NOT_LETTERS = re.compile(r"[\W\d_]+")


def script(word: str) -> str:
    """The script of a word's first letter."""
    return SCRIPT_STARTS[max(0, bisect_right(_STARTS, ord(word[0])) - 1)][1]


def letters(word: str) -> str:
    """The word's letters in lower case."""
    found = _NOT_LETTERS.sub("", word).lower()
    return found if not found or found.isalpha() else "".join(filter(str.isalpha, found))  # numbers such as ½ and ②


def _sequences(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all sequences of one to three letters, word edges included, and each word's number of them."""
    codes = np.frombuffer("".join(f" {word} " for word in words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    lengths = np.array([len(word) + 2 for word in words])
    padded = np.concatenate([codes, np.zeros(2, np.uint64)])
    one, two, three = padded[:-2], padded[1:-1], padded[2:]
    mix = np.uint64(0x9E3779B97F4A7C15)
    pair = (one * mix + two) * mix
    triple = (pair + three) * mix
    ends = np.cumsum(lengths)
    place = np.arange(len(codes)) - np.repeat(ends - lengths, lengths)
    rest = np.repeat(lengths, lengths) - place
    keys = np.stack([pair, triple], axis=1) >> np.uint64(48)
    keys[rest < 2, 0] = keys[rest < 3, 1] = _BUCKETS
    return keys.astype(np.int64), ends - lengths


@dataclass(frozen=True)
class LanguageModel:
    """Log chances of letter sequences per language; ``scripts`` names the scripts each language is written in."""

    languages: list[str]
    table: np.ndarray  # bucket (the last one counts nothing), language
    scripts: list[frozenset[str]]

    def scores(self, words: list[str]) -> np.ndarray:
        """One row per word (letters only) with a score per language; 0 for words without letters."""
        out = np.zeros((len(words), len(self.languages)), np.float32)
        spelled = [i for i, word in enumerate(words) if word]
        if not spelled or not self.languages:
            return out
        chosen = [words[i] for i in spelled]
        keys, starts = _sequences(chosen)
        sums = np.add.reduceat(self.table[keys].sum(axis=1), starts, axis=0)
        for name in {script(word) for word in chosen}:
            fits = np.array([name in known for known in self.scripts])
            if fits.any() and not fits.all():
                rows = np.array([script(word) == name for word in chosen])
                sums[np.ix_(rows, ~fits)] -= 100
        out[spelled] = sums - sums.max(axis=1, keepdims=True)
        return out


def _tally(found: dict[str, int]) -> tuple[np.ndarray, dict[str, int]]:
    """How often each bucket's sequences and each script's letters occur in words, given with their counts."""
    words = [word for word in found if word]
    table, written = np.zeros(_BUCKETS + 1), defaultdict(int)
    if words:
        keys, starts = _sequences(words)
        times = np.repeat([found[word] for word in words], np.diff([*starts, len(keys)]))
        for column in keys.T:
            table += np.bincount(column, times, _BUCKETS + 1)
        table[-1] = 0
    for word in words:
        written[script(word)] += len(word) * found[word]
    return table, written


def learn(samples: Iterable[tuple[str, dict[str, int]]]) -> LanguageModel:
    """A model from (language, counts of its words' letters) pairs."""
    counts, scripts = {}, {}
    for language, found in samples:
        table, written = _tally(found)
        if written:
            counts[language] = counts.get(language, 0) + table
            known = scripts.setdefault(language, defaultdict(int))
            for name, n in written.items():
                known[name] += n
    return _model(counts, scripts)


def _model(counts: dict[str, np.ndarray], scripts: dict[str, dict[str, int]]) -> LanguageModel:
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((_BUCKETS + 1, 0)), [])
    table = np.stack([np.log((counts[x] + 0.5) / (counts[x].sum() + 0.5 * _BUCKETS)) for x in languages], axis=1)
    table[-1] = 0
    usual = [frozenset(s for s, n in scripts[x].items() if n >= 0.01 * sum(scripts[x].values())) for x in languages]
    return LanguageModel(languages, table.astype(np.float32), usual)


def fit(documents: DataFrame, max_rows: int = TRAINING_ROWS_PER_LANGUAGE) -> LanguageModel:
    """Learn from documents with a known ``lang``; at most ``max_rows`` of each language, those of smallest id hash.

    All letters of these documents count, also in scripts without spaces.
    """
    chosen = documents.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang")
    for parts in (["lang", F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLE_PARTS))], ["lang"]):  # the first leaves few rows of each language for the second
        order = Window.partitionBy(*parts).orderBy(F.xxhash64("doc_id"), "doc_id")
        chosen = chosen.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= max_rows).select("doc_id", "lang")
    spelled = F.lower(F.regexp_replace("text", r"[^\p{L}\p{Z}\s]+", ""))  # letters as identify() reads them
    words = (
        documents.select("doc_id", "lang", "text")
        .join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi")
        .select("lang", F.explode(F.regexp_extract_all(spelled, F.lit(rf"\p{{L}}{{1,{_PIECE_LETTERS}}}"), F.lit(0))).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    tallied = words.mapInArrow(_tallies, "lang string, bucket int, script string, n double")
    counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(_BUCKETS + 1))
    scripts: dict[str, dict[str, int]] = defaultdict(dict)
    for row in tallied.groupBy("lang", "bucket", "script").agg(F.sum("n").alias("n")).toLocalIterator():
        if row["script"] is None:
            counts[row["lang"]][row["bucket"]] = row["n"]
        else:
            scripts[row["lang"]][row["script"]] = row["n"]
    return _model(counts, scripts)


def _tallies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over rows (lang, word, count): a row for each language and bucket, and one for each language and script."""
    tables: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(_BUCKETS + 1))
    scripts: dict[tuple[str, str], int] = defaultdict(int)
    for batch in batches:
        found: dict[str, dict[str, int]] = defaultdict(dict)
        for language, word, n in zip(*(column.to_pylist() for column in batch.columns)):
            found[language][word] = n
        for language, words in found.items():
            table, written = _tally(words)
            tables[language] += table
            for name, n in written.items():
                scripts[language, name] += n
    names = ["lang", "bucket", "script", "n"]
    kinds = [pa.string(), pa.int32(), pa.string(), pa.float64()]
    for language, table in tables.items():
        used = np.flatnonzero(table)
        columns = [[language] * len(used), used, [None] * len(used), table[used]]
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names)
    rows = [(language, None, name, n) for (language, name), n in scripts.items()]
    yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)], names)


def label_words(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of every word of several texts, for word scores in text order and words per text.

    All texts advance together, one word at a time, longest first.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    sizes = lengths[order]
    longest = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(longest), side="left")  # texts with more than t words
    came_from = np.zeros(scores.shape, np.int16)
    languages = np.arange(scores.shape[1], dtype=np.int16)
    value = np.zeros((len(sizes), scores.shape[1]), np.float32)
    for t in range(longest):
        n = active[t]
        at, now = starts[:n] + t, value[:n]
        best = now.argmax(axis=1)
        top = now[np.arange(n), best][:, None]
        stays = now >= top - penalty
        came_from[at] = np.where(stays, languages, best[:, None])
        now = np.where(stays, now, top - penalty) - top + scores[at]
        value[:n] = now
    label = np.zeros(len(scores), np.int16)
    current = value.argmax(axis=1).astype(np.int16)
    for t in range(longest - 1, -1, -1):
        n = active[t]
        at = starts[:n] + t
        label[at] = current[:n]
        current[:n] = came_from[at, current[:n]]
    return label


class _Labeller:
    def __init__(self, model: LanguageModel, penalty: float):
        self._model, self._penalty = model, penalty
        self._clear()

    def _clear(self) -> None:
        self._place: dict[str, int] = {}
        self._scores = np.zeros((0, len(self._model.languages)), np.float32)
        self._size = np.zeros(0, np.int64)

    def columns(self, texts: list[str | None]) -> dict[str, pa.Array]:
        if len(self._place) > _REMEMBERED_WORDS:
            self._clear()
        cut = [(text or "").split() for text in texts]
        new = list({word for parts in cut for word in parts if word not in self._place})
        if new:
            spelled = [letters(word) for word in new]
            self._place.update(zip(new, range(len(self._place), len(self._place) + len(new))))
            self._scores = np.concatenate([self._scores, self._model.scores(spelled)])
            self._size = np.concatenate([self._size, [len(word) for word in spelled]])
        lengths = np.array([len(parts) for parts in cut], np.int64)
        places = np.fromiter((self._place[word] for parts in cut for word in parts), np.int64, lengths.sum())
        names = self._model.languages
        labels = label_words(self._scores[places], lengths, self._penalty) if names else np.zeros(len(places), np.int16)
        weight = self._size[places]
        languages, shares, spans = [], [], []
        for end, n in zip(np.cumsum(lengths), lengths):
            own, size = labels[end - n : end], weight[end - n : end]
            total = np.bincount(own, size, max(len(names), 1))
            if not names or not total.sum():
                languages.append(UNDETERMINED), shares.append(0.0), spans.append([])
                continue
            languages.append(names[total.argmax()])
            shares.append(float(total.max() / total.sum()))
            edges = [0, *(np.flatnonzero(np.diff(own)) + 1).tolist(), int(n)]
            spans.append([{"first_word": a, "end_word": b, "lang": names[own[a]]} for a, b in zip(edges, edges[1:])])
        kind = pa.list_(pa.struct([("first_word", pa.int32()), ("end_word", pa.int32()), ("lang", pa.string())]))
        return {"lang_pred": pa.array(languages, pa.string()), "score": pa.array(shares, pa.float64()), "spans": pa.array(spans, kind)}


def identify(documents: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Add the language of each whole text and of its spans.

    ``lang_pred`` is the language of most letters, ``und`` for texts without
    letters (null and empty ones too) or a model without languages; ``score`` is
    its share of the letters; ``spans`` are runs of words, numbered from 0 and
    cut at white space, with their language. Columns with these names are replaced.
    """
    labeller: list[_Labeller] = []

    def transform(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        if not labeller:
            labeller.append(_Labeller(model, penalty))
        return labeller[0].columns(batch.column("text").to_pylist())

    schema = "lang_pred string, score double, spans array<struct<first_word: int, end_word: int, lang: string>>"
    return map_text(documents, "text", schema, transform)
