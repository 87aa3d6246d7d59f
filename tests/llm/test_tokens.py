import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from touchcredit.llm import byte_bpe, queries, token_counts
from touchcredit.llm.pieces import SPLIT_PATTERN, piece_starts, pieces, words

ODD_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces \n\n and\tlines \n",
    "a" * 5000,
    "a" * 151 + " aaaaa " + "ha" * 60,
    "ab" * 700 + " " + "xyz" * 300,
    "it's we'll 12345 ... !!!   　x",
    "漢字かな交じり文 हिन्दी עברית 😀😀",
    "before<|endoftext|>after <|endoftext|>",
    "tail \r\n \r\n",
    "repeat",
    "repeat",
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, text, "x") for i, text in enumerate(ODD_TEXTS)], "doc_id bigint, text string, token_ids string")


@pytest.fixture(scope="module")
def reference():
    path = queries.tokenizer_file("byte_bpe_50k.tiktoken")
    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})


def test_pieces_make_up_the_text():
    for text in ODD_TEXTS:
        assert "".join(pieces(text)) == (text or "")


def test_pieces_of_many_texts_start_where_words_do():
    rng = random.Random(5)
    texts = ["".join(rng.choices([" ", " ", "a", "7", "'s", ".", "\n", "\u3000", "\xa0", "é", "字", "か"], k=rng.randint(0, 12))) for _ in range(3_000)]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    edges = np.cumsum([0, *(len(text.encode()) for text in texts)])
    starts = piece_starts(data, edges).tolist()
    cut = [data[a:b].tobytes().decode() for a, b in zip(starts, [*starts[1:], len(data)])]
    assert [word for piece in cut for word in words(piece)] == [word for text in texts for word in words(text)]
    assert len(cut) > len(texts)


def test_texts_without_spaces_are_forgotten(monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED_CHARACTERS", 1_000)
    encoder = byte_bpe.RecursiveEncoder({bytes([b]): b for b in range(256)})
    for i in range(20):
        text = f"{i:03}" * 200
        assert encoder.columns([text, None])["decoded"].to_pylist() == [text.encode(), b""]
    assert sum(map(len, [*encoder._known, *encoder._older])) <= 3_000


def test_encoding_matches_the_tokenizer_library_and_decodes(odd, reference):
    rows = byte_bpe.encode(odd, queries.tokenizer_file("byte_bpe_50k.tiktoken")).orderBy("doc_id").collect()
    for text, row in zip(ODD_TEXTS, rows, strict=True):
        assert row["token_ids"] == reference.encode_ordinary(text or "")
        assert bytes(row["decoded"]) == (text or "").encode()


def merged_one_by_one(word: str, ranks: dict[bytes, int]) -> list[int]:
    """The rule itself: contract the leftmost pair of lowest rank until none is left."""
    parts = [bytes([b]) for b in word.encode()]
    while found := [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]:
        i = min(found)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


@pytest.mark.parametrize("long_word", [0, 1_000])
def test_any_order_of_ranks(monkeypatch, long_word):
    """Made-up vocabularies in which a merge may create a pair of lower rank, for both queries."""
    monkeypatch.setattr(byte_bpe, "LONG_WORD", long_word)
    rng = random.Random(7)
    for _ in range(12):
        tokens = list({"".join(rng.choices("abc", k=rng.randint(2, 5))).encode() for _ in range(60)})
        rng.shuffle(tokens)
        ranks = {token: i for i, token in enumerate([*(bytes([b]) for b in range(256)), *tokens])}
        texts = ["".join(rng.choices("abc", k=rng.randint(1, 40))) for _ in range(150)] + ["abc" * 30, "a" * 90, "aab" * 25]
        ids = byte_bpe.RecursiveEncoder(ranks).columns(texts)["token_ids"].to_pylist()
        assert ids == [merged_one_by_one(text, ranks) for text in texts]


def test_encoding_of_no_rows(odd):
    assert byte_bpe.encode(odd.limit(0), queries.tokenizer_file("byte_bpe_50k.tiktoken")).count() == 0


def test_digests_of_documents(spark, sf_small, reference):
    texts = {row["doc_id"]: row["text"] for row in queries.read(spark, sf_small, "documents").collect()}
    rows = queries.token_digests(spark, sf_small).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = reference.encode_ordinary(texts[row["doc_id"]] or "")
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256((texts[row["doc_id"]] or "").encode()).hexdigest()


def test_counts_match_the_tokenizer_library(spark, odd, sf_small):
    path = queries.tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    count = lambda text: len(library.encode(text or "", add_special_tokens=False).ids)
    for row in token_counts.count_tokens(odd, path).collect():
        assert row["n_tokens"] == count(row["text"]), row["text"]
    texts = {row["doc_id"]: row["text"] for row in queries.read(spark, sf_small, "documents").collect()}
    for row in queries.document_token_counts(spark, sf_small).collect():
        assert row["n_tokens"] == count(texts[row["doc_id"]])
        assert row["n_bytes"] == len((texts[row["doc_id"]] or "").encode())


def test_tokenizer_folder_is_a_setting():
    assert queries.tokenizer_file("x").startswith(os.environ["TOKENIZER_DIR"])
