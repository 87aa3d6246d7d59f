import random
import re

from touchcredit.llm import near_duplicates, queries
from touchcredit.llm.components import components, links_in_groups
from pyspark.sql import functions as F


def exact_groups(texts: dict, size: int, percent: int) -> dict:
    """Smallest reachable id per document by comparing every pair."""
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in texts}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(i for i in texts if sets[i])
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            if min(len(sets[a]), len(sets[b])) * 100 < percent * max(len(sets[a]), len(sets[b])):
                continue
            shared = len(sets[a] & sets[b])
            if 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {i: (len(sets[i]), root(i)) for i in texts}


def edited_copies(seed: int, n: int) -> dict:
    """Made-up texts: chains of copies with a few changed words each, and unrelated ones."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 6)))
    texts = {0: None, 1: "", 2: " \n ", 3: "two words", 4: "TWO words", 5: "é É", 6: "é é"}
    while len(texts) < n:
        words = [word() for _ in range(rng.choice([1, 4, 30, 120, 2000]))]
        for _ in range(rng.choice([1, 1, 2, 25])):
            texts[len(texts) + rng.randint(1, 3) * 1000] = " ".join(words)
            for _ in range(rng.randint(0, max(1, len(words) // 25))):
                words[rng.randrange(len(words))] = word()
    return texts


def test_groups_match_comparing_every_pair(spark):
    for seed, size, percent in ((1, 3, 85), (2, 5, 80)):
        texts = edited_copies(seed, 250)
        docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id bigint, text string, id string")
        found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicate_groups(docs, size, percent).collect()}
        assert found == exact_groups(texts, size, percent)


def test_groups_of_documents_match_comparing_every_pair(spark, sf_small):
    texts = {row["doc_id"]: row["text"] for row in queries.read(spark, sf_small, "documents").collect()}
    rows = queries.near_duplicates_of_documents(spark, sf_small).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == exact_groups(texts, 3, 85)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)


def test_small_blocks_find_the_same_groups(spark, monkeypatch):
    texts = edited_copies(3, 150)
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    monkeypatch.setattr(near_duplicates, "BLOCK_SIGNATURES", 4)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 300)
    monkeypatch.setattr(near_duplicates, "BROADCAST_ROWS", 0)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicate_groups(docs, 5, 80).collect()}
    assert found == exact_groups(texts, 5, 80)


def test_keeping_one_of_each(spark):
    rows = [(None, "a b c d e f", "n1"), (None, "a b c d e f", "n2"), (7, "a b c d e f", "x"), (3, "a b c d e f", "y"), (3, "a b c d e f", "y"), (9, None, "z")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, component_id string")
    kept = near_duplicates.keep_one_of_each(docs).collect()
    assert sorted(r["component_id"] for r in kept) == ["n1", "n2", "y", "z"]
    assert near_duplicates.keep_one_of_each(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(200).select((F.col("id") + 5).alias("a"), (F.col("id") + 6).alias("b"))
    found = components(links.union(spark.createDataFrame([(900, 800), (800, 800)], "a bigint, b bigint")))
    assert {r["id"]: r["component"] for r in found.collect()} == {**{i: 5 for i in range(5, 206)}, 800: 800, 900: 800}


def test_large_groups_compare_everyone_who_is_not_connected(spark):
    """Made-up groups whose members are linked by a rule: all in one, in three clusters, in a chain, and nobody."""
    linked = {0: lambda a, b: True, 1: lambda a, b: a % 3 == b % 3, 2: lambda a, b: abs(a - b) == 4, 3: lambda a, b: False}
    rows = spark.range(240).selectExpr("id % 4 AS group", "id", "1 AS weight", "10L AS blocks")
    compared = []

    def compare(met):
        together = {}
        for r in met.collect():
            together.setdefault((r["group"], r["first"], r["second"]), set()).add(r["id"])
        compared.append({g: sum(len(ids) for (group, *_), ids in together.items() if group == g) for g in linked})
        pairs = [(a, b) for (g, *_), ids in together.items() for a in ids for b in ids if a < b and linked[g](a, b)]
        return spark.createDataFrame(pairs, "a bigint, b bigint")

    found = {r["id"]: r["component"] for r in components(links_in_groups(rows, 6, compare)).collect()}
    assert found == {i: {0: 0, 1: 1 + 4 * (i // 4 % 3), 2: 2}[i % 4] for i in range(240) if i % 4 != 3}
    assert compared[0][0] < 80 and compared[1][0] == 0  # connected at once: never compared again
