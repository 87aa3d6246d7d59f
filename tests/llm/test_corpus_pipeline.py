"""Every stage of the pipeline on a made-up corpus with bad, foreign, copied and contaminated documents."""

import random

import pytest

import corpus_pipeline
from tests.llm.test_models import WORDS

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score double, component_id bigint, token_ids string"


def document(doc_id, text, lang="en"):
    return doc_id, text, lang, "made up", len(text or ""), 0.25, -1, "kept"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    draw = random.Random(8)

    def prose(lang, n=120):
        said = [draw.choice(list(WORDS[lang])) for _ in range(n)]
        return " ".join(word.capitalize() + "." if i % 9 == 8 else word for i, word in enumerate(said))

    def junk():
        return " ".join(draw.choice(["$$$", "CLICK", "0000", "!!!", "###"]) for _ in range(120))

    good = {i: prose("en" if i % 2 else "de") for i in range(60)}
    bad = {i: junk() for i in range(100, 160)}
    item = prose("en", 30)
    special = {200: good[1], 201: good[1].replace("the", "that", 1), 202: f"{prose('en')} {item} {prose('en')}", 203: None, 204: "", 205: " \n"}
    rows = [document(i, text, "de" if i < 60 and i % 2 == 0 else "en") for i, text in {**good, **bad, **special}.items()]
    rows.append(document(None, prose("en")))
    folder = str(tmp_path_factory.mktemp("corpus"))
    tables = {
        "documents": (rows, SCHEMA),
        "labels": ([(i, int(i < 100), 0) for i in [*good, *bad]], "doc_id bigint, quality int, toxic int"),
        "benchmark": ([(1, item), (2, "the"), (3, None)], "item_id bigint, text string"),
    }
    for name, (content, schema) in tables.items():
        spark.createDataFrame(content, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder, set(good)


def test_exactly_the_good_documents_stay(spark, corpus):
    folder, good = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder))
        assert docs.columns == spark.read.parquet(f"{folder}/documents.parquet").columns
        left[name] = {r["doc_id"] for r in docs.collect()}
    worded = good | {200, 201, 202, None}
    assert left["quality classifier"] == left["language ID"] == worded
    assert left["MinHash near-dedup"] == worded - {200, 201}
    assert left["benchmark decontamination"] == worded - {200, 201, 202}
    result = {r["doc_id"]: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert result.keys() == worded - {200, 201, 202}
    assert all(r["n_tokens"] == len(r["token_ids"]) > 0 and r["lang"] == ("de" if i is not None and i % 2 == 0 else "en") for i, r in result.items())


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_and_repeated_rows(spark, corpus, name, stage):
    folder, _ = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert stage(spark, docs.limit(0), folder).count() == 0
    twice = docs.where("doc_id = 3")
    kept = [r["doc_id"] for r in stage(spark, docs.union(twice), folder).collect()]
    assert kept.count(3) == (1 if name == "MinHash near-dedup" else 2)
