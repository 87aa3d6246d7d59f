import random
import re
from collections import Counter

from touchcredit.llm import decontaminate, queries


def exact(docs: dict, items: dict) -> dict:
    """Best similarity of each item with any window of its size, for those that reach the limit."""
    words = lambda text: re.findall(r"[^\W_]+", (text or "").lower())
    found = {}
    for item_id, text in items.items():
        item = words(text)
        run = min(5, len(item))
        grams = lambda w: Counter(tuple(w[k : k + run]) for k in range(len(w) - run + 1))
        wanted = grams(item)
        for doc_id, doc in docs.items():
            own = words(doc)
            for start in range(max(1, len(own) - len(item) + 1)) if item else ():
                window = grams(own[start : start + len(item)])
                shared = sum((window & wanted).values()) / sum((window | wanted).values())
                if shared >= decontaminate.SIMILARITY:
                    found[doc_id, item_id] = max(shared, found.get((doc_id, item_id), 0))
    return found


def test_planted_passages(spark):
    rng = random.Random(4)
    some = lambda n: ["".join(rng.choices("abcdefghij", k=4)) for _ in range(n)]
    items = {i: " ".join(some(rng.choice([3, 12, 60]))) for i in range(12)} | {90: "", 91: None, 92: "again and again and again and again and again"}
    docs = {0: None, 1: "", 2: items[92] + ". " + items[92].upper()}
    for i in range(3, 60):
        passage = (items[rng.randrange(12)] or "").split()
        for _ in range(rng.choice([0, 0, 1, 3])):
            passage[rng.randrange(len(passage))] = "changed"
        docs[i] = " ".join([*some(rng.randint(0, 80)), *passage, *some(30)])
    rows = spark.createDataFrame([(i, t, "x") for i, t in docs.items()] + [(None, items[0], "n")], "doc_id bigint, text string, item_id string")
    bench = spark.createDataFrame([*items.items(), (0, items[0])], "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]): round(r["similarity"], 9) for r in decontaminate.find_passages(rows, bench).collect()}
    right = exact(docs, items)
    assert found == {key: round(value, 9) for key, value in right.items()}
    kept = {r["doc_id"] for r in decontaminate.without_passages(rows, bench).collect()}
    assert kept == {*docs, None} - {doc_id for doc_id, item_id in right if len((items[item_id] or "").split()) >= 5}
    everything = {r["doc_id"] for r in decontaminate.without_passages(rows, bench, min_words=1).collect()}
    assert everything == {*docs, None} - {doc_id for doc_id, _ in right}
    assert decontaminate.find_passages(rows.limit(0), bench).count() == decontaminate.find_passages(rows, bench.limit(0)).count() == 0


def test_edited_copies_of_repetitive_items(spark):
    # Made-up texts for the test; in the second pair another word is repeated instead.
    once = [f"w{i}" for i in range(260)]
    items = {1: " ".join(["la"] * 96 + ["one", "two", "three", "four", "five"]), 2: " ".join([*once, *["la"] * 24])}
    docs = {1: " ".join(["la"] * 96 + ["six", "seven", "eight", "nine", "ten"]), 2: " ".join([*once, *["ho"] * 24]), 3: " ".join(once[:60])}
    rows = spark.createDataFrame([*docs.items()], "doc_id bigint, text string")
    bench = spark.createDataFrame([*items.items()], "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]): round(r["similarity"], 9) for r in decontaminate.find_passages(rows, bench).collect()}
    assert found == {key: round(value, 9) for key, value in exact(docs, items).items()}
    assert {*found} == {(1, 1), (2, 2)}


def test_passages_of_the_benchmark(spark, sf_small):
    texts = lambda table, key: {r[key]: r["text"] for r in queries.read(spark, sf_small, table).collect()}
    found = {(r["doc_id"], r["item_id"]) for r in queries.benchmark_passages(spark, sf_small).collect()}
    holds = {(d, i) for d, doc in texts("documents", "doc_id").items() for i, item in texts("benchmark", "item_id").items() if item in (doc or "")}
    assert holds and holds <= found


def test_passages_in_scripts_without_spaces(spark):
    item = "北京是中华人民共和国的首都"
    docs = [(1, f"大家都知道{item}也是一座古老的城市。"), (2, "上海是一座很大的城市也是港口"), (3, "the"), (4, "กรุงเทพมหานครเป็นเมืองหลวง")]
    rows = spark.createDataFrame(docs, "doc_id bigint, text string")
    bench = spark.createDataFrame([(1, item), (2, "the"), (3, "เทพมหานครเป็นเมือง")], "item_id bigint, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontaminate.find_passages(rows, bench).collect()} == {(1, 1), (3, 2), (4, 3)}
    assert {r["doc_id"] for r in decontaminate.without_passages(rows, bench).collect()} == {2, 3}
