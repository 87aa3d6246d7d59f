import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from touchcredit.llm import queries, repeats


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every run, found by trying each period at each word."""
    found, n = {}, len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def without_repeats(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


def check(texts: list[str | None]) -> None:
    for text, (runs, collapsed) in zip(texts, repeats._find(texts)):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        assert runs == sorted(all_runs(words), key=lambda run: (run[0], run[2]))
        assert collapsed == without_repeats(words, runs)


@settings(deadline=None)
@given(st.lists(st.lists(st.sampled_from("ab"), max_size=40).map(" ".join), min_size=1, max_size=4))
def test_runs_of_two_words(texts):
    check(texts)


@settings(deadline=None)
@given(st.lists(st.tuples(st.lists(st.sampled_from("abc"), min_size=1, max_size=5), st.integers(1, 9)), min_size=1, max_size=6))
def test_repeated_sequences(sequences):
    check([" ".join(word for part, times in sequences for word in part * times)])


def test_long_and_odd_texts():
    draw = random.Random(4)
    some = [draw.choice("abcdefgh") for _ in range(400)]
    check([None, "", " \n", "a", "x " * 3_000, " ".join(some * 5 + ["z"] + some[:50] * 6), "é 漢 " * 7, "x y " * 6, "a a a a a", "a a a a a a"])


def test_every_row_of_a_table(spark):
    rows = [(1, "a b " * 5, "c"), (1, "a b " * 5, "c"), (None, None, None), (3, "", "c"), (4, "x " * 6 + "a b c " * 5, "c")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, runs string")
    found = repeats.find_runs(table)
    assert sorted(map(repr, ((r["doc_id"], [tuple(run) for run in r["runs"]], r["collapsed"]) for r in found.collect()))) == sorted(
        map(repr, [(1, [(0, 10, 2)], "a b"), (1, [(0, 10, 2)], "a b"), (None, [], ""), (3, [], ""), (4, [(0, 6, 1), (6, 15, 3)], "x a b c")])
    )
    assert repeats.find_runs(table.limit(0)).count() == 0
    best = {r["doc_id"]: r for r in queries.run_digests(table).collect()}
    assert [best[4][name] for name in ("n_runs", "start", "length", "period", "exponent_milli")] == [2, 0, 6, 1, 6000]
    assert [best[3][name] for name in ("n_runs", "start", "length", "period", "exponent_milli")] == [0, None, None, None, None]
