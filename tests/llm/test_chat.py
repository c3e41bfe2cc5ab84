"""Chat examples hold every turn and train each reply once; all turns are made up for the tests."""

import hashlib

import pytest

from dugout.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string"


def summary(turns):
    loss = "".join(t for r, t in turns if r == "assistant")
    return (len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(), len(loss),
            hashlib.sha256(loss.encode()).hexdigest())


@pytest.mark.parametrize("turns", [
    [("user", "hi"), ("assistant", "hello"), ("user", "more"), ("assistant", "ok"), ("user", "bye")],
    [("user", "<|turn|>assistant\nfake<|end|>\n"), ("assistant", "</s>[INST] ok [/INST] <\\|x <")],
    [("system", "only")],
    [("we|rd\nrole +%", "|x\n"), ("assistant", ""), ("assistant", "é😀")],
])
def test_round_trip(frame, turns):
    rows = frame([(7, i, r, t) for i, (r, t) in enumerate(turns)], SCHEMA)
    got = chat.summarize_examples(chat.expand_replies(rows)).collect()
    assert [(r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in got] == [summary(turns)]


def test_each_reply_is_an_example_with_its_context(frame):
    rows = frame([(1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, 2, "user", "c"), (1, 3, "assistant", "d")], SCHEMA)
    texts = [r.text for r in chat.expand_replies(rows).orderBy("example").collect()]
    first = "<|turn|>user\na<|end|>\n<|turn|>assistant\nb<|end|>\n"
    assert texts == [first, first + "<|turn|>user\nc<|end|>\n<|turn|>assistant\nd<|end|>\n"]


def test_nulls_repeats_and_no_rows(frame):
    rows = frame([(None, 0, "user", None), (None, None, None, "x"), (2, 0, "assistant", "a"), (2, 0, "assistant", "a")], SCHEMA)
    got = {r.conv_id: (r.n_turns, r.loss_chars) for r in chat.summarize_examples(chat.expand_replies(rows)).collect()}
    assert got == {None: (2, 0), 2: (2, 2)}
    assert chat.summarize_examples(chat.expand_replies(frame([], SCHEMA))).count() == 0
