import hashlib

from hypothesis import example, given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from touchcredit.llm import chat, queries

TOKENIZER = queries.tokenizer_file("byte_bpe_50k.json")


def summary(turns: list) -> tuple:
    """n_turns, turns digest, loss characters and loss digest of (role, text) turns."""
    said = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    loss = "".join(text or "" for role, text in turns if role == "assistant")
    return len(turns), hashlib.sha256(said.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest()


def read_back(formatted) -> dict:
    return {r["conv_id"]: tuple(r)[1:5] for r in chat.summarize(formatted).collect()}


def test_conversations_read_back(spark, sf_small):
    table = queries.read(spark, sf_small, "conversations")
    turns = {}
    for r in sorted(table.collect(), key=lambda r: (r["conv_id"], r["turn"])):
        turns.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    right = {i: summary(t) for i, t in turns.items()}
    assert read_back(chat.format_conversations(table, TOKENIZER)) == right
    assert read_back(chat.format_conversations(table, TOKENIZER, budget=60, history=30)) == right


def test_windows_keep_the_system_turn_and_mask_repeats(spark):
    # Made-up turns for the test.
    turns = [("system", "Be brief."), *[(role, f"{role} says {i} " + "word " * 20) for i in range(6) for role in ("user", "assistant")]]
    made = list(chat.windows(((*turn, 28) for turn in turns), budget=90, history=30))
    assert len(made) > 3
    for window in made:
        assert chat.parse(window["text"])[0] == turns[0]
    for window in made[1:]:
        assert window["n_repeated"] == 2
    masked = [chat.unescape(w["text"][s["start"] : s["end"]]) for w in made for s in w["loss"]]
    assert masked == [text for role, text in turns if role == "assistant"]


def test_windows_hold_no_more_tokens_than_their_budget(spark):
    # Made-up turns for the test.
    said = ["Несомненно, продолжительность путешествия зависит от обстоятельств. " * n for n in (1, 3, 2, 4, 1, 1, 3, 2)]
    rows = [(1, 0, "system", "Отвечай кратко.")] + [(1, i + 1, ("user", "assistant")[i % 2], text) for i, text in enumerate(said)]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    library = Tokenizer.from_file(TOKENIZER)
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    system, longest = count(chat.format_turn(*rows[0][2:])), max(count(chat.format_turn(*row[2:])) for row in rows)
    budget = system + longest + 100
    made = chat.format_conversations(table, TOKENIZER, budget=budget, history=budget // 2).collect()
    assert len(made) > 2 and any(window["n_repeated"] > 1 for window in made)
    assert all(count(window["text"]) <= budget for window in made)


def test_odd_conversations(spark):
    rows = [(1, 0, None, None), (1, None, "assistant", "first"), (None, 1, "user", "x"), (2, 0, "ro\nle\\n", "<|im_end|>\n"), (2, 0, "assistant", "a" * 90_000), (2, 0, "assistant", "a" * 90_000)]
    table = spark.createDataFrame([(*r, "z") for r in rows], "conv_id bigint, turn bigint, role string, text string, window string")
    assert read_back(chat.format_conversations(table, TOKENIZER)) == {
        1: summary([("assistant", "first"), (None, None)]),
        None: summary([("user", "x")]),
        2: summary([("assistant", "a" * 90_000)] * 2 + [("ro\nle\\n", "<|im_end|>\n")]),
    }
    assert chat.format_conversations(table.limit(0), TOKENIZER).count() == 0


@example("\\\n", "")
@given(st.text(alphabet="<[|\\/s>INST]\nx"), st.text(alphabet="<[|\\/s>INST]\nnx"))
def test_control_strings_are_escaped_reversibly(role, text):
    turn = chat.format_turn(role, text)
    assert chat.parse(turn) == [(role, text)]
    inner = chat.escape(text)
    assert not any(mark in inner for mark in ("<|", "</s>", "<s>", "[INST]", "[/INST]"))
