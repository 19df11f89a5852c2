"""How the tokens of two vocabularies cover the same texts.

Both vocabularies cut a text into tokens of whole bytes. Where tokens of both
end at the same byte, a group ends: the tokens of one group stand for the same
bytes, and each token of the one is linked with each of the other. How often
two ids are linked over the whole corpus says which ids correspond.

The texts are encoded once and their ids stored. A first reading finds the
distinct pairs of ids, which a minimal perfect hash numbers without gaps, so
that documents are counted in plain arrays; these are added up in a tree. A
second one aligns the documents again and looks the counts up.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from assetpulse.llm.byte_tokens import byte_level_encoding, vocabulary_size
from assetpulse.llm.perfect_hash import PerfectHash
from assetpulse.session import new_work_dir

#: Tokens of both vocabularies aligned at once, and links of a group listed one by one.
STEP, LISTED = 1_000_000, 4_096
#: Words kept ready in a task, and their length; a full store starts afresh.
KNOWN_WORDS, LONG_WORD = 400_000, 64
#: Pairs whose counts a task holds; more are counted in several rounds.
ROUND = 4_000_000
#: Counts per row while they are added up, and rows added at once.
BLOCK, FAN = 65_536, 32
SUMS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


class Vocabularies:
    """The byte-level vocabulary A and the piece vocabulary B."""

    def __init__(self, tokenizer_json: bytes, piece_model: bytes) -> None:
        self.bytes_of_a = byte_level_encoding(tokenizer_json)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        ids = range(self.pieces.vocab_size())
        pieces = [self.pieces.id_to_piece(i) for i in ids]
        self.b = [bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode()
                  for i, p in zip(ids, pieces)]
        lengths = np.zeros(vocabulary_size(tokenizer_json), np.int64)
        for token in self.bytes_of_a.token_byte_values():
            lengths[self.bytes_of_a.encode_single_token(token)] = len(token)
        self.lengths = lengths, np.array([len(b) for b in self.b], np.int64)

        self.types = tuple(np.min_scalar_type(max(len(n) - 1, 1)).newbyteorder("<") for n in self.lengths)
        # Where spaces only start pieces, words behind single spaces are encoded one by one.
        self.by_words = all("▁" not in p.lstrip("▁") for p in pieces)
        self.known: dict[str, tuple[bytes, bytes] | None] = {}

    def encode_whole(self, text: str) -> tuple[bytes, bytes]:
        """Ids of a space and the text in A and in B; none if B cannot spell them."""
        a, b = self.bytes_of_a.encode_ordinary(f" {text}"), self.pieces.encode(text)
        if b"".join(map(self.b.__getitem__, b)) != f" {text}".encode():
            return b"", b""
        return np.array(a, self.types[0]).tobytes(), np.array(b, self.types[1]).tobytes()

    def encode_word(self, word: str) -> tuple[bytes, bytes] | None:
        """The same for a word that is kept; None for what can change its neighbours' ids."""
        coded = None if not word or word[0].isspace() else self.encode_whole(word)
        coded = coded if coded and coded[0] else None
        if len(word) <= LONG_WORD:
            if len(self.known) >= KNOWN_WORDS:
                self.known.clear()
            self.known[word] = coded
        return coded

    def encode(self, text: str | None) -> tuple[bytes, bytes]:
        """Ids of a space and the whole text in A and in B; none for no text."""
        if not text:
            return b"", b""
        known, encode_word = self.known, self.encode_word
        coded = [known[w] if w in known else encode_word(w) for w in text.split(" ")] if self.by_words else [None]
        if None in coded:
            return self.encode_whole(text)
        return b"".join([c[0] for c in coded]), b"".join([c[1] for c in coded])


@lru_cache(maxsize=1)
def vocabularies(tokenizer_json: bytes, piece_model: bytes) -> Vocabularies:
    """One copy for all tasks that a Python worker runs."""
    return Vocabularies(tokenizer_json, piece_model)


class Aligned(NamedTuple):
    """Links of several documents, and the groups that they come from."""

    doc: np.ndarray  # of each link, as a position in the batch
    pair: np.ndarray  # both ids in one number
    times: np.ndarray  # how many links of the document's group this one stands for
    groups: tuple[np.ndarray, np.ndarray]  # of each token of A and of B


def align(a: np.ndarray, b: np.ndarray, doc_of_a: np.ndarray, lengths: tuple[np.ndarray, np.ndarray]) -> Aligned:
    """Group the tokens of documents laid end to end, and link them within groups.

    Both rows of ids cover the same bytes. A group with very many links has
    few distinct ones, which are then counted instead of listed.
    """
    ends_a, ends_b = np.cumsum(lengths[0][a]), np.cumsum(lengths[1][b])
    meet = np.searchsorted(ends_b, ends_a)
    last_a = ends_b[meet] == ends_a
    last_b = np.zeros(len(b), bool)
    last_b[meet[last_a]] = True
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    stop_a, stop_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
    start_a, start_b = np.append(0, stop_a[:-1]), np.append(0, stop_b[:-1])
    many = (stop_a - start_a) * (stop_b - start_b) > LISTED

    partners = np.where(many, 0, stop_b - start_b)[group_a]
    left = np.repeat(np.arange(len(a)), partners)
    within = np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners, partners)
    right = start_b[group_a[left]] + within
    size = len(lengths[1])
    docs, pairs = [doc_of_a[left]], [a[left] * size + b[right]]
    times = [np.ones(len(left), np.int64)]
    for g in np.flatnonzero(many):
        ids_a, n_a = np.unique(a[start_a[g]:stop_a[g]], return_counts=True)
        ids_b, n_b = np.unique(b[start_b[g]:stop_b[g]], return_counts=True)
        pairs.append((ids_a[:, None] * size + ids_b).ravel())
        times.append((n_a[:, None] * n_b).ravel())
        docs.append(np.full(len(pairs[-1]), doc_of_a[start_a[g]]))
    return Aligned(np.concatenate(docs), np.concatenate(pairs), np.concatenate(times), (group_a, group_b))


@lru_cache
def numerals(size: int, sign: str) -> np.ndarray:
    """The ids below ``size`` as text, each with a sign behind it."""
    return np.array([f"{i}{sign}" for i in range(size)], object)


def written_groups(a: np.ndarray, b: np.ndarray, groups: tuple[np.ndarray, np.ndarray],
                   ends: np.ndarray, size: int) -> list[str]:
    """The groups of each document as text, like ``a1,a2|b1;a3|b2,b3``.

    ``ends`` holds each document's end among the tokens of both vocabularies,
    whose ids are below ``size``.
    """
    group_a, group_b = groups
    stop_a, stop_b = (np.cumsum(np.bincount(g)) for g in groups)
    out = np.empty(len(a) + len(b), object)
    last_a = np.append(group_a[1:] != group_a[:-1], True)
    last_b = np.append(group_b[1:] != group_b[:-1], True)
    # A group's tokens of A come after all earlier ones of B, those of B after its own of A.
    at_a = np.arange(len(a)) + np.append(0, stop_b)[group_a]
    at_b = np.arange(len(b)) + stop_a[group_b]
    for ids, at, last, sign in ((a, at_a, last_a, "|"), (b, at_b, last_b, ";")):
        out[at] = np.where(last, numerals(size, sign)[ids], numerals(size, ",")[ids])
    parts = out.tolist()
    return ["".join(parts[i:j])[:-1] for i, j in zip([0, *ends[:-1]], ends)]


def portions(batch: pd.DataFrame, types: tuple[np.dtype, np.dtype]) -> Iterator[tuple[np.ndarray, ...]]:
    """Positions of documents with tokens, their ids end to end, and their counts of tokens."""
    sizes = [batch[c].str.len().to_numpy(np.int64) // t.itemsize for c, t in zip(("a", "b"), types)]
    full = np.flatnonzero(sizes[0])
    steps = np.cumsum((sizes[0] + sizes[1])[full]) // STEP
    for step in np.unique(steps):
        at = full[steps == step]
        a, b = (np.frombuffer(b"".join(batch[c].iloc[at]), t).astype(np.int64) for c, t in zip(("a", "b"), types))
        yield at, a, b, sizes[0][at], sizes[1][at]


def encoded(docs: DataFrame, files: tuple[bytes, bytes]) -> DataFrame:
    """The ids of every document in both vocabularies, as bytes."""
    shared = docs.sparkSession.sparkContext.broadcast(files)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both = vocabularies(*shared.value)
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.iloc[start:start + 256]
                ids = [both.encode(text) for text in part["text"]]
                yield pd.DataFrame({"doc_id": part["doc_id"], "a": [a for a, _ in ids], "b": [b for _, b in ids]})

    # As text, ids stay whole numbers beside nulls.
    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        encode, "doc_id string, a binary, b binary").withColumn("row", F.monotonically_increasing_id())


def distinct_pairs(rows: DataFrame, lengths: tuple, types: tuple) -> DataFrame:
    """Every pair of ids linked somewhere, once."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = np.zeros(0, np.int64)
        for batch in batches:
            for at, a, b, n_a, _ in portions(batch, types):
                pairs = np.unique(align(a, b, np.repeat(at, n_a), lengths).pair)
                new = np.setdiff1d(pairs, known, assume_unique=True)
                yield pd.DataFrame({"pair": new})
                known = np.union1d(known, new) if len(known) < ROUND else new

    return rows.select("a", "b").mapInPandas(find, "pair long").distinct()


@F.pandas_udf(BinaryType())
def added(counts: pd.Series) -> bytes:
    """The sum of count arrays of equal length."""
    total = np.frombuffer(counts.iloc[0], np.int64).copy()
    for row in counts.iloc[1:]:
        total += np.frombuffer(row, np.int64)
    return total.tobytes()


def counted(rows: DataFrame, index: PerfectHash, lengths: tuple, types: tuple) -> np.ndarray:
    """In how many documents each pair of the index is linked, by the pair's number."""
    shared = rows.sparkSession.sparkContext.broadcast(index)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, part = np.zeros(len(shared.value.keys), np.int64), 0
        ids_pairs = len(lengths[0]) * len(lengths[1])
        for batch in batches:
            part = int(batch["part"].iloc[0]) if len(batch) else part
            for at, a, b, n_a, _ in portions(batch, types):
                links = align(a, b, np.repeat(np.arange(len(at)), n_a), lengths)
                once = np.unique(links.doc * ids_pairs + links.pair)
                numbers = shared.value.numbers(once % ids_pairs)
                np.add.at(counts, numbers[numbers >= 0], 1)
        blocks = [(part, i // BLOCK, counts[i:i + BLOCK].tobytes())
                  for i in range(0, len(counts), BLOCK) if counts[i:i + BLOCK].any()]
        yield pd.DataFrame(blocks, columns=["part", "block", "counts"])

    parts = rows.rdd.getNumPartitions()
    sums = rows.select("a", "b", F.spark_partition_id().alias("part")).mapInPandas(
        count, "part int, block int, counts binary")
    while parts > 1:
        parts = -(-parts // FAN)
        sums = sums.groupBy(F.floor(F.col("part") / FAN).cast("int").alias("part"), "block").agg(added("counts").alias("counts"))
    total = np.zeros(len(index.keys), np.int64)
    for _, block, counts in sums.toPandas().itertuples(index=False):
        total[block * BLOCK:][:BLOCK] = np.frombuffer(counts, np.int64)
    shared.unpersist()
    return total


def looked_up(rows: DataFrame, index: PerfectHash, counts: np.ndarray, highest: np.ndarray, first: bool,
              lengths: tuple, types: tuple) -> DataFrame:
    """Each document's links and their counts, so far as the index holds them.

    Only the first round describes the tokens and groups themselves.
    """
    shared = rows.sparkSession.sparkContext.broadcast((index, counts, highest))

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, counts, highest = shared.value
        size = max(map(len, lengths))
        for batch in batches:
            found = np.zeros((len(SUMS), len(batch)), np.int64)
            digests = [""] * len(batch) if first else [None] * len(batch)
            for at, a, b, n_a, n_b in portions(batch, types):
                links = align(a, b, np.repeat(at, n_a), lengths)
                numbers = index.numbers(links.pair)
                held = numbers >= 0
                doc, pair, times = links.doc[held], links.pair[held], links.times[held]
                count = counts[numbers[held]]
                np.add.at(found[3], doc, times)
                np.add.at(found[4], doc, times * (count == highest[pair // len(lengths[1])]))
                np.add.at(found[5], doc, times * count)
                if first:
                    found[0][at], found[1][at] = n_a, n_b
                    ends = links.groups[0][np.cumsum(n_a) - 1] + 1
                    found[2][at] = np.diff(ends, prepend=0)
                    for i, text in zip(at, written_groups(a, b, links.groups, np.cumsum(n_a + n_b), size)):
                        digests[i] = hashlib.sha256(text.encode()).hexdigest()
            yield pd.DataFrame({"row": batch["row"], "doc_id": batch["doc_id"], **dict(zip(SUMS, found)),
                                "groups_sha256": digests})

    return rows.mapInPandas(look_up, "row long, doc_id string, " + ", ".join(f"{n} long" for n in SUMS)
                            + ", groups_sha256 string")


def align_vocabularies(docs: DataFrame, tokenizer_file: str, model_file: str) -> DataFrame:
    """Align the tokens of two vocabularies over every document.

    ``docs`` needs doc_id and text; each row counts as a document, repeated
    ones too. ``tokenizer_file`` is a byte-level ``tokenizer.json`` (A) and
    ``model_file`` a SentencePiece model (B). Returns per document doc_id, n_a
    and n_b tokens, n_groups, n_links between tokens of A and B in one group,
    n_best (links whose pair of ids is, for its id of A, linked in the most
    documents), count_sum (these numbers of documents, summed over the links)
    and groups_sha256, the digest of the groups. Texts that are null or empty
    or that a vocabulary cannot spell have no tokens: zeros, and '' as digest.
    """
    with open(tokenizer_file, "rb") as one, open(model_file, "rb") as other:
        files = one.read(), other.read()
    both = vocabularies(*files)
    lengths, types = both.lengths, both.types
    spark, work = docs.sparkSession, new_work_dir(docs.sparkSession, "aligned")
    encoded(docs, files).write.parquet(f"{work}/ids", compression="zstd")
    rows = spark.read.parquet(f"{work}/ids")
    distinct_pairs(rows, lengths, types).write.parquet(f"{work}/pairs")
    pairs = spark.read.parquet(f"{work}/pairs")
    rounds = max(1, -(-pairs.count() // ROUND))

    share = F.pmod(F.xxhash64("pair"), F.lit(rounds))
    highest = np.zeros(len(lengths[0]), np.int64)
    for k in range(rounds):
        index = PerfectHash(pairs.where(share == k).toArrow()["pair"].to_numpy())
        counts = counted(rows, index, lengths, types)
        np.maximum.at(highest, index.keys // len(lengths[1]), counts)
        spark.createDataFrame(pa.table({"pair": index.keys, "documents": counts})).write.parquet(f"{work}/counts/{k}")
    found = None
    for k in range(rounds):
        stored = spark.read.parquet(f"{work}/counts/{k}").toArrow()
        index = PerfectHash(stored["pair"].to_numpy())
        counts = np.zeros(len(index.keys), np.int64)
        counts[index.numbers(stored["pair"].to_numpy())] = stored["documents"].to_numpy()
        part = looked_up(rows, index, counts, highest, k == 0, lengths, types)
        found = part if found is None else found.unionByName(part)
    return found.groupBy("row").agg(
        F.max("doc_id").cast("long").alias("doc_id"), *[F.sum(name).alias(name) for name in SUMS],
        F.max("groups_sha256").alias("groups_sha256")).drop("row")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The byte-level 50k and the 32k piece vocabulary in TOKENIZER_DIR aligned over all documents."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_vocabularies(spark.read.parquet(f"{folder}/documents.parquet"), *files)
