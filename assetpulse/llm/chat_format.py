"""Conversations as token sequences with a loss mask.

Roles and texts are encoded on their own and joined by the ids that mark where
a turn starts and ends, which no text can produce. A string like such a mark
inside a text is escaped, so that the sequence can also be written out as text
and read back without losing or gaining a turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetpulse.llm.byte_tokens import byte_level_encoding, vocabulary_size

#: Written before and after a turn; their ids follow those of the vocabulary.
START, END = "<|im_start|>", "<|im_end|>"
#: A mark inside a text gets one more backslash than it has: ``<|im_end|>`` is written ``<\|im_end|>``.
MARK = re.compile(r"<(\\*)\|(?=im_(?:start|end)\|>)")
ESCAPED_MARK = re.compile(r"<\\(\\*)\|(?=im_(?:start|end)\|>)")
#: A sequence this long ends with its turn; the conversation goes on in the next row.
ROW_TOKENS = 1_000_000
IDS = np.dtype("<i4")


def escape(text: str) -> str:
    return MARK.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return ESCAPED_MARK.sub(r"<\1|", text)


def role_line(role: str) -> str:
    """The role and the line break that ends it; one inside the role is spelled out."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"


def read_role(line: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(line))


class ChatCoder:
    """A byte-level vocabulary with two more ids, for the start and the end of a turn."""

    def __init__(self, tokenizer_json: bytes) -> None:
        self.encoding = byte_level_encoding(tokenizer_json)
        self.start = vocabulary_size(tokenizer_json)
        self.end = self.start + 1
        self.between = self.encode("\n")

    def encode(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), IDS).tobytes()

    def decode(self, ids: np.ndarray) -> str:
        return self.encoding.decode_bytes(ids.tolist()).decode()

    def sequence(self, turns: list[tuple[bytes, bytes, bool]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of encoded turns, and 1 for each id that is to be learnt, else 0."""
        start, end = (np.array([i], IDS).tobytes() for i in (self.start, self.end))
        segments = [s for role, text, _ in turns for s in (start + role, text, end + self.between)]
        ends = np.cumsum([len(s) // IDS.itemsize for s in segments])
        steps = np.zeros(ends[-1] + 1, np.int8)
        learnt = np.flatnonzero([learn for *_, learn in turns])
        # Texts without ids start and end at one place, and so cancel out.
        np.add.at(steps, ends[3 * learnt], 1)
        np.add.at(steps, ends[3 * learnt + 1], -1)
        return np.frombuffer(b"".join(segments), IDS), np.cumsum(steps[:-1], dtype=np.int8)

    def turns(self, ids: np.ndarray) -> Iterator[tuple[str, str]]:
        """Role and text of every turn of a sequence."""
        for start, end in zip(np.flatnonzero(ids == self.start), np.flatnonzero(ids == self.end)):
            role, _, text = self.decode(ids[start + 1:end]).partition("\n")
            yield read_role(role), unescape(text)

    def learnt(self, ids: np.ndarray, mask: np.ndarray) -> Iterator[str]:
        """The texts under the loss mask, one after the other."""
        edges = np.flatnonzero(np.diff(mask, prepend=0, append=0))
        for start, end in edges.reshape(-1, 2):
            yield unescape(self.decode(ids[start:end]))

    def written(self, ids: np.ndarray) -> str:
        """A sequence as text, marks included."""
        marks = np.flatnonzero(ids >= self.start)
        parts = [self.decode(ids[:marks[0]] if len(marks) else ids)]
        for mark, after in zip(marks, [*marks[1:], len(ids)]):
            parts += [START if ids[mark] == self.start else END, self.decode(ids[mark + 1:after])]
        return "".join(parts)


@lru_cache(maxsize=1)
def chat_coder(tokenizer_json: bytes) -> ChatCoder:
    """One coder for all tasks that a Python worker runs."""
    return ChatCoder(tokenizer_json)


def shared_tokenizer(df: DataFrame, tokenizer_file: str):
    with open(tokenizer_file, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def format_chats(turns: DataFrame, tokenizer_file: str, learnt_role: str = "assistant") -> DataFrame:
    """Turn conversations into token sequences for training.

    ``turns`` needs conv_id, turn, role and text, one row per turn; a null role
    or text counts as empty. Returns conv_id, part, n_turns, input_ids and
    loss_mask, which is 1 for the ids of the texts of ``learnt_role``. Turns
    are put in order by number, null first; those with equal numbers by role
    and text, and repeated rows stay. Turns without conv_id make one
    conversation. A conversation takes one row, or several of about a million
    tokens, in order and in one partition. Turns are encoded before they are
    brought together, so a conversation that holds much of the table costs one
    task no more than joining its ids.
    """
    tokenizer = shared_tokenizer(turns, tokenizer_file)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = chat_coder(tokenizer.value)
        for batch in batches:
            yield pd.DataFrame({
                "conv_id": batch["conv_id"], "turn": batch["turn"],
                "role": [coder.encode(role_line(role or "")) for role in batch["role"]],
                "text": [coder.encode(escape(text or "")) for text in batch["text"]],
                "learn": batch["role"] == learnt_role})

    def assemble(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = chat_coder(tokenizer.value)
        columns = ["conv_id", "part", "n_turns", "input_ids", "loss_mask"]
        current, part, waiting, size, done = None, 0, [], 0, []
        for batch in batches:
            for conv_id, role, text, learn in batch[["conv_id", "role", "text", "learn"]].itertuples(index=False):
                if waiting and (conv_id != current or size >= ROW_TOKENS):
                    done.append((current, part, len(waiting), *coder.sequence(waiting)))
                    part, waiting, size = part + 1 if conv_id == current else 0, [], 0
                elif conv_id != current:
                    part = 0
                current = conv_id
                waiting.append((role, text, learn))
                size += (len(role) + len(text)) // IDS.itemsize
                if len(done) >= 500 or (done and size >= ROW_TOKENS):
                    yield pd.DataFrame(done, columns=columns)
                    done = []
        if waiting:
            done.append((current, part, len(waiting), *coder.sequence(waiting)))
        yield pd.DataFrame(done, columns=columns)

    # As text, numbers stay whole beside nulls.
    encoded = turns.select(F.col("conv_id").cast("string"), F.col("turn").cast("string"), "role", "text").mapInPandas(
        encode, "conv_id string, turn string, role binary, text binary, learn boolean")
    return (encoded.repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("turn").cast("long"), "role", "text")
            .mapInPandas(assemble, "conv_id string, part int, n_turns int, input_ids array<int>, loss_mask array<tinyint>")
            .withColumn("conv_id", F.col("conv_id").cast("long")))


def read_chats(formatted: DataFrame, tokenizer_file: str) -> DataFrame:
    """Read sequences back and describe each conversation.

    ``formatted`` is what :func:`format_chats` returns; the rows of one
    conversation have to follow each other in one partition, as they do there.
    Returns conv_id, n_turns, turns_sha256 (of role, line break, text, line
    break for every turn), loss_chars and loss_sha256 (of all text to be
    learnt) and formatted_chars (the length of the conversation written out).
    """
    tokenizer = shared_tokenizer(formatted, tokenizer_file)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = chat_coder(tokenizer.value)
        current, found = None, []
        for batch in batches:
            for conv_id, part, ids, mask in batch[["conv_id", "part", "input_ids", "loss_mask"]].itertuples(index=False):
                if part == 0:
                    if len(found) >= 1000:
                        yield described(found)
                        found = []
                    current = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                    found.append(current)
                for role, text in coder.turns(ids):
                    current[1] += 1
                    current[2].update(f"{role}\n{text}\n".encode())
                for text in coder.learnt(ids, mask):
                    current[3] += len(text)
                    current[4].update(text.encode())
                current[5] += len(coder.written(ids))
        yield described(found)

    def described(found: list[list]) -> pd.DataFrame:
        return pd.DataFrame([(i, n, turns.hexdigest(), chars, loss.hexdigest(), length)
                             for i, n, turns, chars, loss, length in found],
                            columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.withColumn("conv_id", F.col("conv_id").cast("string")).mapInPandas(
        read, "conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long").withColumn("conv_id", F.col("conv_id").cast("long"))
