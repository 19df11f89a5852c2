"""Encoding and decoding with a SentencePiece vocabulary of merge type.

Merging the best pair again and again has a known result for every prefix of
a word, and that result is settled by its last token. So the encoder walks a
word once. At each place an automaton names the tokens that end there, and the
one to keep is the one that could follow the last token of the prefix before
it: merging the two together must leave exactly these two. Read backwards,
the table of last tokens gives the ids.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The sign for a space, which only starts tokens or fills them.
SPACE = "▁"
#: Words and pairs of tokens kept ready in a task; a full store starts afresh.
KNOWN_WORDS = 100_000
KNOWN_PAIRS = 500_000
LONG_WORD = 64
#: Texts whose ids are handed back together.
TEXTS_AT_ONCE = 500
NEVER = float("inf")


class PieceCoder:
    """Encodes and decodes like the library that the vocabulary was made for."""

    def __init__(self, model: bytes) -> None:
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.vocab_size()
        self.pieces = [library.id_to_piece(i) for i in range(size)]
        self.bytes = {i: int(self.pieces[i][3:5], 16) for i in range(size) if library.is_byte(i)}
        self.byte_ids = {b: i for i, b in self.bytes.items()}
        self.unknown = library.unk_id()
        special = {i for i in range(size) if library.is_control(i) or library.is_unknown(i)} | self.bytes.keys()
        self.silent = special - self.bytes.keys()
        self.ids = {p: i for i, p in enumerate(self.pieces) if i not in special}
        self.id_text = {p: str(i) for p, i in self.ids.items()}
        self.piece_text = {p: p.replace(SPACE, " ") for p in self.ids}
        self.cost = {p: -library.get_score(i) for p, i in self.ids.items()}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, (piece, -len(piece)))
        self.automaton.make_automaton()
        self.fits: dict[str, dict[str, bool]] = {}
        self.tested = 0
        self.known: dict[str, tuple[str, str]] = {}

    def merged(self, text: str) -> list[str]:
        """Merge the best neighbours, the leftmost of equals, until none can."""
        cost, parts = self.cost.get, list(text)
        if len(parts) > LONG_WORD:
            return self.merged_long(text)
        costs = [cost(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while costs and (least := min(costs)) < NEVER:
            i = costs.index(least)
            parts[i] += parts.pop(i + 1)
            del costs[i]
            if i:
                costs[i - 1] = cost(parts[i - 1] + parts[i], NEVER)
            if i < len(costs):
                costs[i] = cost(parts[i] + parts[i + 1], NEVER)
        return parts

    def merged_long(self, text: str) -> list[str]:
        """The same with a heap, for texts whose length would tell."""
        parts: list[str | None] = list(text)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        cost, end = self.cost, len(parts)
        heap = [(cost[pair], i, pair) for i in range(end - 1) if (pair := text[i:i + 2]) in cost]
        heapq.heapify(heap)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i] if parts[i] else end
            if j >= end or parts[i] + parts[j] != pair:
                continue
            parts[i], parts[j], after[i] = pair, None, after[j]
            if after[j] < end:
                before[after[j]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < end and (wider := parts[x] + parts[y]) in cost:
                    heapq.heappush(heap, (cost[wider], x, wider))
        return [p for p in parts if p]

    def follows(self, last: str, piece: str) -> bool:
        """Whether ``piece`` may come right after ``last``; "" stands for a word's start."""
        if self.tested >= KNOWN_PAIRS:
            self.fits.clear()
            self.tested = 0
        self.tested += 1
        fit = self.merged(last + piece) == ([last, piece] if last else [piece])
        self.fits.setdefault(last, {})[piece] = fit
        return fit

    def word_pieces(self, word: str) -> list[str]:
        """Tokens of a word that begins with a space sign and has no other.

        A character that no token has stands for itself.
        """
        last = [""] * (len(word) + 1)
        fits = self.fits
        for end, (piece, before) in self.automaton.iter(word):  # at each end the longest first
            end += 1
            if not last[end]:
                previous = last[end + before]
                try:
                    fit = fits[previous][piece]
                except KeyError:
                    fit = self.follows(previous, piece)
                if fit:
                    last[end] = piece
        pieces, at = [], len(word)
        while at:
            piece = last[at] or word[at - 1]
            pieces.append(piece)
            at -= len(piece)
        pieces.reverse()
        return pieces

    def piece_ids(self, pieces: list[str]) -> list[int]:
        """Ids of tokens; other characters are spelled in bytes."""
        ids = []
        for piece in pieces:
            if (i := self.ids.get(piece)) is not None:
                ids.append(i)
            else:
                ids += [self.byte_ids.get(b, self.unknown) for b in piece.encode()]
        return ids

    def word_ids(self, word: str) -> list[int]:
        return self.piece_ids(self.word_pieces(word))

    def run_ids(self, spaces: int, word: str) -> list[int]:
        """Ids of a run of spaces and the word behind it, if any.

        The word takes the last space if they merge, the run keeps it otherwise.
        """
        ids = self.word_ids(SPACE + word) if word else []
        if ids and ids[0] != self.ids.get(SPACE):
            spaces -= 1
        else:
            ids = ids[1:]
        return [self.ids[p] for p in self.merged(SPACE * spaces)] + ids

    def encode(self, text: str) -> list[int]:
        text = text.replace(SPACE, " ")
        if not text:
            return []
        return [i for run, word in re.findall("( +)([^ ]*)", f" {text}")
                for i in (self.run_ids(len(run), word) if len(run) > 1 else self.word_ids(SPACE + word))]

    def surface(self, ids: list[int]) -> str:
        """The text of ids, the space before the first word included."""
        out, pending = [], bytearray()
        for i in ids:
            if i in self.bytes:
                pending.append(self.bytes[i])
                continue
            if pending:
                out.append(pending.decode(errors="replace"))
                pending.clear()
            if i not in self.silent:
                out.append(self.pieces[i])
            elif i == self.unknown:
                out.append(" ⁇ ")
        return "".join(out).replace(SPACE, " ") + pending.decode(errors="replace")

    def decode(self, ids: list[int]) -> str:
        return self.surface(ids).removeprefix(" ")

    def coded_word(self, word: str) -> tuple[str, str]:
        """A word's ids joined by commas, and the text that they decode to."""
        pieces = self.word_pieces(SPACE + word)
        try:
            coded = ",".join([self.id_text[p] for p in pieces]), "".join([self.piece_text[p] for p in pieces])
        except KeyError:  # a character spelled in bytes
            ids = self.piece_ids(pieces)
            coded = ",".join(map(str, ids)), self.surface(ids)
        if len(word) <= LONG_WORD:
            if len(self.known) >= KNOWN_WORDS:
                self.known.clear()
            self.known[word] = coded
        return coded

    def round_trip(self, text: str) -> tuple[str, str]:
        """All ids of a text, joined by commas, and the text decoded from them."""
        words = text.replace(SPACE, " ").split(" ")
        if "" in words:  # empty, or more than one space together
            ids = self.encode(text)
            return ",".join(map(str, ids)), self.decode(ids)
        known, coded = self.known.get, self.coded_word
        both = [known(w) or coded(w) for w in words]
        return ",".join([b[0] for b in both]), "".join([b[1] for b in both]).removeprefix(" ")


@lru_cache(maxsize=2)
def coder(model: bytes) -> PieceCoder:
    """One coder for all tasks that a Python worker runs."""
    return PieceCoder(model)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode every whole text and decode its ids again.

    ``docs`` needs doc_id and text; a null text counts as empty and has no
    tokens. Returns doc_id, n_tokens, ids (all token ids in order) and decoded,
    the text that these ids stand for. The vocabulary goes to the tasks by
    broadcast; it is as large as the model file.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = coder(model.value)
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.iloc[start:start + TEXTS_AT_ONCE]
                both = [pieces.round_trip(text or "") for text in part["text"]]
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(),
                                    "ids": [np.fromstring(ids, np.int32, sep=",") for ids, _ in both],
                                    "decoded": [decoded for _, decoded in both]})

    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        encoded, "doc_id string, ids array<int>, decoded string").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"), "ids", "decoded")


def with_digests(encoded: DataFrame) -> DataFrame:
    """Add the SHA-256 of the decimal ids joined by commas, and of the decoded text."""
    return encoded.withColumns({"ids_sha256": F.sha2(F.array_join("ids", ",").cast("binary"), 256),
                                "decoded_sha256": F.sha2(F.col("decoded").cast("binary"), 256)})


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of all documents with the 32k vocabulary in TOKENIZER_DIR."""
    encoded = encode_documents(spark.read.parquet(f"{folder}/documents.parquet"),
                               os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return with_digests(encoded).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
