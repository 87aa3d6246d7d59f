"""All credentials here are made up for the tests."""

import math
import random
import re
import string
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from touchcredit.llm import credentials, queries

ALLOWED = re.compile("|".join(f"(?:{p})" for p in credentials.ALLOWED), re.DOTALL)


def found(text, allowed=ALLOWED):
    return [(credentials.KINDS[kind], text[start:end]) for start, end, kind in credentials.find(text, allowed)]


def entropy(text: str) -> float:
    return -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values())


@settings(deadline=None)
@given(st.text(alphabet="abcdef0123", max_size=60), st.integers(2, 9), st.floats(0.5, 3.2))
def test_windows_have_the_entropy(run, window, bits):
    covered = set()
    for i in range(len(run) - window + 1):
        if entropy(run[i : i + window]) >= bits - 1e-12:
            covered |= set(range(i, i + window))
    spans = list(credentials.dense_windows(run, window, bits))
    assert {i for start, end in spans for i in range(start, end)} == covered
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_known_formats():
    key = "AKIA" + "Q7" * 8
    text = f'é "API-key"="abcdef" apikey: abcde PASSWORD = \'hunter22\' x {key} {key[:19]} {"0af" * 8} {"0af" * 7} tokens: abcdef'
    assert found(text) == [("assign", "PASSWORD = 'hunter22"), ("access", key), ("hex", "0af" * 8)]
    assert found("api_key:'a.b=c/d'") == [("assign", "api_key:'a.b=c/d")]
    assert found("toKen=abcdef paſſword=abcdef") == []


def test_dense_strings_and_allow_list():
    draw = random.Random(1)
    secret = "".join(draw.choice(string.ascii_letters + string.digits) for _ in range(44))
    upper = "9233A8ECF7C5B09FE5949719B6B82BC439E9329B"
    kinds = dict(found(f"see {secret} and {upper}."))
    assert kinds["dense_base64"] in secret and len(kinds["dense_base64"]) > 30 and kinds["dense_hex"] in upper
    assert found(f"token={secret}") == [("assign", f"token={secret}")]
    harmless = """123e4567-e89b-12d3-a456-426614174000 getElementByIdentifierNameOrTag Donaudampfschifffahrtsgesellschaft
      ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789 /news/2024/05/31/some-longer-article-about-things wJalrXUtnFEMI7MDENGbPxRfiCYEXAMPLEKEY"""
    assert found(harmless) == []
    assert found(harmless, re.compile(r"(?!)")) != []
    assert found("Aa1" * 20_000 + "!") == []
    assert found("a1B-" * 20_000 + "!") == []


def test_every_document(spark, sf_mid):
    texts = {r["doc_id"]: r["text"] or "" for r in queries.read(spark, sf_mid, "documents").collect()}
    rows = {r["doc_id"]: r for r in queries.document_credentials(spark, sf_mid).collect()}
    assert rows.keys() == texts.keys()
    for i, text in texts.items():
        keys = [m for m in re.findall(r"[0-9a-f]+", text) if len(m) >= 24]
        assert rows[i]["n_hex"] == len(keys) and rows[i]["n_assign"] == len(re.findall(r'(?i)token = "[0-9a-f]{6,}', text))
        spans = [span.split(":") for span in rows[i]["spans"].split(",") if span]
        assert [text[int(a) : int(b)] for kind, a, b in spans if kind == "hex"] == keys
    assert sum(r["n_hex"] for r in rows.values()) > 10


def test_odd_rows(spark):
    rows = [(1, None, "x"), (None, "", "x"), (2, "secret: abcdef", "x"), (2, "secret: abcdef", "x")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, credentials string")
    result = [(r["doc_id"], [tuple(c) for c in r["credentials"]]) for r in credentials.scan(table).collect()]
    assert sorted(map(repr, result)) == sorted(map(repr, [(1, []), (None, []), *[(2, [("assign", 0, 14)])] * 2]))
    assert credentials.scan(table.limit(0)).count() == 0
