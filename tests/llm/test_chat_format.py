"""Conversations come back from their token sequences as they went in. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np

from assetpulse.llm.chat_format import ChatCoder, escape, format_chats, read_chats, unescape

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SIGNS = ["<|im_end|>", "<|im_start|>", "<\\|im_end|>", "<\\\\|im_start|>", "<|", "|>", "<", "\\", "im_end|>", "\n",
         "assistant", "<|endoftext|>", " ", "é", "梦", "word "]
SCHEMA = "conv_id long, turn long, role string, text string, part string"


def made_text(draw):
    return "".join(draw.choice(SIGNS) for _ in range(draw.randrange(12)))


def described(turns):
    """The expected row of a conversation, its turns being in order."""
    text = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    loss = "".join(text or "" for role, text in turns if role == "assistant")
    return len(turns), hashlib.sha256(text.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest()


def test_marks_in_texts_are_escaped_reversibly():
    draw = random.Random(1)
    for text in (made_text(draw) for _ in range(5000)):
        written = escape(text)
        assert unescape(written) == text
        assert "<|im_end|>" not in written and "<|im_start|>" not in written


def test_round_trip(spark):
    draw = random.Random(2)
    made = {c: [(draw.choice(["user", "assistant", None, "a\nb", "\\n"]), draw.choice([None, made_text(draw), made_text(draw)]))
                for _ in range(draw.randrange(1, 9))] for c in [*range(60), 2**60 + 1]}
    rows = [(c, n, role, text, "clash") for c, turns in made.items() for n, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    formatted = format_chats(spark.createDataFrame(rows, SCHEMA), TOKENIZER)
    found = {r["conv_id"]: tuple(r)[1:5] for r in read_chats(formatted, TOKENIZER).collect()}
    assert found == {c: described(turns) for c, turns in made.items()}


def test_sequence_and_mask(spark):
    rows = [(1, 1, "assistant", "Yes.", ""), (1, 0, "user", "Well?", ""), (1, 2, "assistant", "", "")]
    [row] = format_chats(spark.createDataFrame(rows, SCHEMA), TOKENIZER).collect()
    coder = ChatCoder(open(TOKENIZER, "rb").read())
    ids, mask = np.array(row["input_ids"]), np.array(row["loss_mask"])
    assert coder.written(ids) == ("<|im_start|>user\nWell?<|im_end|>\n<|im_start|>assistant\nYes.<|im_end|>\n"
                                  "<|im_start|>assistant\n<|im_end|>\n")
    assert coder.decode(ids[mask == 1]) == "Yes." and set(mask) == {0, 1}


def test_long_conversations_take_several_rows(spark):
    text = "one two three " * 30_000
    rows = [(7, n, "assistant" if n % 2 else "user", text, "") for n in range(30)] + [(8, 0, "user", "hello", "")]
    formatted = format_chats(spark.createDataFrame(rows, SCHEMA).repartition(4), TOKENIZER)
    parts = [(r["conv_id"], r["part"]) for r in formatted.select("conv_id", "part").collect()]
    assert sorted(parts) == [(7, 0), (7, 1), (7, 2), (8, 0)]
    found = {r["conv_id"]: tuple(r)[1:5] for r in read_chats(formatted, TOKENIZER).collect()}
    assert found == {7: described([(r[2], r[3]) for r in rows[:30]]), 8: described([("user", "hello")])}


def test_null_numbers_repeated_rows_and_no_rows(spark):
    rows = [(None, 0, "user", "a", ""), (None, None, "user", "b", ""), (3, 1, "user", "same", ""), (3, 1, "user", "same", "")]
    found = {r["conv_id"]: tuple(r)[1:5] for r in read_chats(
        format_chats(spark.createDataFrame(rows, SCHEMA), TOKENIZER), TOKENIZER).collect()}
    assert found == {None: described([("user", "b"), ("user", "a")]), 3: described([("user", "same")] * 2)}
    assert read_chats(format_chats(spark.createDataFrame([], SCHEMA), TOKENIZER), TOKENIZER).collect() == []
