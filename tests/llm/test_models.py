import zlib

import numpy as np

from touchcredit.llm import boosting, language, quality, queries


def fold(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


def test_quality_on_held_out_documents(spark, sf_mid):
    labels = {r["doc_id"]: r["quality"] for r in queries.read(spark, sf_mid, "labels").collect()}
    rows = queries.quality_scores(spark, sf_mid).collect()
    assert len(rows) == queries.read(spark, sf_mid, "documents").count()
    assert all(r["held_out"] == (fold(r["doc_id"], 3) == 1) and r["predicted"] == (r["score"] >= 0.5) and 0 <= r["score"] <= 1 for r in rows)
    tested = [(r["predicted"], labels[r["doc_id"]]) for r in rows if r["held_out"] and r["doc_id"] in labels]
    assert sum(p == y for p, y in tested) / len(tested) >= 0.95


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(1)
    rows = rng.random((4000, 3))
    labels = ((rows[:, 0] > 0.5) != (rows[:, 1] > 0.3)).astype(float)
    forest = boosting.fit(rows[:3000], labels[:3000])
    assert ((forest.probability(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.95
    assert boosting.fit(rows[:0], labels[:0]).probability(rows[:2]).tolist() == [0.5, 0.5]
    assert boosting.fit(rows[:50], np.ones(50)).probability(rows[:1])[0] > 0.9


def test_odd_texts_get_scores(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, "x" * 300_000, "c"), (None, "Some words.", "d")], "doc_id bigint, text string, score string")
    labels = spark.createDataFrame([(1, 1, 0), (2, None, 0), (3, 0, 0), (None, 1, 0)], "doc_id bigint, quality int, toxic int")
    forest = quality.fit(docs, labels)
    scores = [r["score"] for r in quality.score(docs, forest).collect()]
    assert len(scores) == 4 and scores[0] == scores[1] and all(0 <= s <= 1 for s in scores)
    assert quality.score(docs.limit(0), quality.fit(docs.limit(0), labels.limit(0))).count() == 0


def test_language_of_held_out_documents(spark, sf_mid):
    truth = {r["doc_id"]: r["lang"] for r in queries.read(spark, sf_mid, "documents").collect()}
    rows = queries.document_languages(spark, sf_mid).collect()
    assert len(rows) == len(truth)
    tested = [r["lang_pred"] == truth[r["doc_id"]] for r in rows if r["held_out"] and truth[r["doc_id"]]]
    assert sum(tested) / len(tested) >= 0.95
    assert all(r["held_out"] == (fold(r["doc_id"], 4) == 2) for r in rows)


#: Made-up training words in two Latin-script languages and one Cyrillic one.
WORDS = {
    "en": {w: 5 for w in "the and with that from this have which their would there other about these".split()},
    "de": {w: 5 for w in "der und nicht eine einen auch werden durch über für sich zwischen schön können".split()},
    "ru": {w: 5 for w in "и не что это который быть только когда человек время".split()},
}


def test_spans_of_mixed_text(spark):
    model = language.learn(WORDS.items())
    english, german = "the other would have that which there with this", "nicht zwischen der und einen für können über auch"
    texts = [f"{english} {german} {english}", "что когда 12 время", None, "", "12 !!", "漢字"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    rows = language.identify(docs, model).orderBy("doc_id").collect()
    assert [tuple(s) for s in rows[0]["spans"]] == [(0, 9, "en"), (9, 18, "de"), (18, 27, "en")]
    assert [r["lang_pred"] for r in rows[:5]] == ["en", "ru", "und", "und", "und"]
    assert rows[5]["lang_pred"] in WORDS
    assert language.identify(docs, language.learn([])).where("lang_pred = 'und'").count() == len(texts)


def test_scripts_without_spaces_are_learned(spark):
    # Made-up texts for the test: random characters of two ranges, in long sentences without spaces.
    rng = np.random.default_rng(5)
    some = lambda first, n: "，".join("".join(map(chr, rng.integers(first, first + 80, 60))) for _ in range(n))
    rows = [(i, *((some(0x4E00, 30), "zh") if i % 2 else (some(0x5E00, 30), "yue"))) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.fit(docs)
    assert model.languages == ["yue", "zh"]
    assert all(r["lang_pred"] == r["lang"] for r in language.identify(docs, model).collect())


def test_every_word_of_the_sample_counts(spark):
    # Made-up words for the test: more different ones than a short list would hold, the last ones by order with their own letters.
    words = [f"{a}{b}{c}{d}" for a in "abcdefghijklmno" for b in "abcdefghijklmno" for c in "abcdefghijklmno" for d in "abcdefghijklmnop"]
    docs = spark.createDataFrame([(1, " ".join([*words, "zzyzx"]), "x")], "doc_id bigint, text string, lang string")
    found = {word: 1 for word in [*words, "zzyzx"]}
    assert len(found) > 50_000
    assert np.array_equal(language.fit(docs).table, language.learn([("x", found)]).table)


def test_viterbi_equals_trying_every_labelling():
    rng = np.random.default_rng(3)
    lengths = np.array([5, 0, 3, 6, 1])
    scores = rng.normal(size=(lengths.sum(), 3)).astype(np.float32)
    found = language.label_words(scores, lengths, 1.0)
    for end, n in zip(np.cumsum(lengths), lengths):
        own = scores[end - n : end]
        value = lambda labels: sum(own[i, x] for i, x in enumerate(labels)) - sum(a != b for a, b in zip(labels, labels[1:]))
        best = max(value(labels) for labels in np.ndindex(*[3] * n)) if n else 0
        assert abs(value(found[end - n : end].tolist()) - best) < 1e-4


def test_many_languages_and_numbers_alone(spark):
    """Two hundred made-up languages, each with its own letters; numbers are no letters."""
    text = lambda i: " ".join(chr(0x4E00 + 40 * i + k) + chr(0x4E00 + 40 * i + k + 1) for k in range(30))
    rows = [(i, text(i), f"x{i:03}") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.fit(docs)
    assert len(model.languages) == 200
    assert all(r["lang_pred"] == r["lang"] for r in language.identify(docs, model).collect())
    numbers = spark.createDataFrame([(1, "½ ²"), (2, "①②"), (3, "12 Ⅷ")], "doc_id bigint, text string")
    assert {r["lang_pred"] for r in language.identify(numbers, model).collect()} == {"und"}
    assert language.identify(docs.limit(0), language.fit(docs.limit(0))).count() == 0
