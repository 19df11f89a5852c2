"""Toxicity scores from subword bags.

A word is the bag of its character n-grams, so a misspelling shares most of
its parts with the word it stands for. Embeddings of the parts are averaged
over each word, the words over the text, and a linear softmax reads the
average. Embeddings and softmax are trained together.

Since everything after the embeddings is linear, a text's score is the mean of
one number per word. Scoring needs only these numbers.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 2**18
LENGTHS = (3, 4, 5)
#: Labelled texts that a full sample has.
FULL_SAMPLE = 4_500
WORD = re.compile(r"\w+")
#: Words whose number a task keeps; when full, the store starts afresh.
KNOWN_WORDS = 400_000


def subwords(word: str) -> list[int]:
    """Buckets of a word's n-grams and of the whole word, its ends marked."""
    marked = f"<{word}>".encode()
    parts = [marked[i:i + n] for n in LENGTHS for i in range(len(marked) - n + 1)]
    return [zlib.crc32(p) % BUCKETS for p in (*parts, marked)]


def telling_buckets(seen: list[np.ndarray], toxic: np.ndarray, most: int, least_z: float) -> np.ndarray:
    """Buckets that occur in clearly more texts of one label than of the other.

    ``least_z`` holds for ``FULL_SAMPLE`` texts. What a bucket can reach grows with
    the root of their number and chance hits do not, so the gate takes the middle way.
    """
    least_z *= min(1.0, len(toxic) / FULL_SAMPLE) ** 0.25
    counts = np.zeros((2, BUCKETS))
    for buckets, label in zip(seen, toxic):
        counts[label, buckets] += 1
    sizes = np.bincount(toxic, minlength=2)[:, None]
    share = counts.sum(0) / len(toxic)
    z = np.abs(counts[1] / sizes[1] - counts[0] / sizes[0]) / np.sqrt(share * (1 - share) * (1 / sizes).sum() + 1e-9)
    best = np.argsort(-z, kind="stable")[:most]
    return np.sort(best[z[best] >= least_z])


def fit(texts: list[str], toxic: np.ndarray, dims: int = 4, steps: int = 250, rate: float = 0.01,
        sparsity: float = 0.05, most: int = 1_024, least_z: float = 8.0, seed: int = 7) -> np.ndarray:
    """Train on labelled texts; returns each bucket's number and, last, the bias.

    Buckets that say nothing about the label keep an embedding of zero: first
    those that are about as frequent under either label, then those that the
    group penalty ``sparsity`` drives there. So ordinary words add nothing to
    a score, however short or long the text. Both labels weigh the same.
    """
    if len(set(toxic.tolist())) < 2:  # nothing to tell apart
        return np.append(np.zeros(BUCKETS), 5.0 if len(toxic) and toxic[0] else -5.0)
    parts: dict[str, np.ndarray] = {}
    bags = [Counter(WORD.findall(t.lower())) for t in texts]
    for words in bags:
        for word in words:
            if word not in parts:
                parts[word] = np.array(subwords(word), np.int32)
    seen = [np.unique(np.concatenate([parts[w] for w in words])) if words else np.zeros(0, int) for words in bags]
    buckets = telling_buckets(seen, toxic, most, least_z)
    if not len(buckets):  # nothing tells them apart
        return np.append(np.zeros(BUCKETS), -5.0)
    column = np.full(BUCKETS, -1)
    column[buckets] = np.arange(len(buckets))
    told = {w: (c[c >= 0], len(c)) for w, p in parts.items() if ((c := column[p]) >= 0).any()}
    means = np.zeros((len(texts), len(buckets)), np.float32)
    for row, words in zip(means, bags):
        for word in words.keys() & told.keys():
            columns, length = told[word]
            np.add.at(row, columns, words[word] / length)
        row /= max(1, words.total())
    centre, spread = means.mean(0), means.std(0) + 1e-6
    means = (means - centre) / spread

    random = np.random.default_rng(seed)
    embeddings, softmax = random.normal(0, 0.01, (len(buckets), dims)), random.normal(0, 0.5, (dims, 2))
    params = [p.astype(np.float32) for p in (embeddings, softmax, np.zeros(2))]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    goal = np.eye(2)[toxic]
    weight = (0.5 / goal.mean(0))[toxic][:, None] / len(toxic)
    for step in range(1, steps + 1):
        embeddings, softmax, bias = params
        hidden = means @ embeddings
        odds = np.exp((logits := hidden @ softmax + bias) - logits.max(1, keepdims=True))
        error = ((odds / odds.sum(1, keepdims=True) - goal) * weight).astype(np.float32)
        slopes = means.T @ (error @ softmax.T), hidden.T @ error + 1e-3 * softmax, error.sum(0)
        for k, (slope, (first, second)) in enumerate(zip(slopes, moments)):
            first += 0.1 * (slope - first)
            second += 0.001 * (slope * slope - second)
            size = np.sqrt(second / (1 - 0.999**step))
            stride = rate / ((size if k else size.max(initial=0)) + 1e-8)
            params[k] = (params[k] - stride * first / (1 - 0.9**step)).astype(np.float32)
            if not k:
                norms = np.linalg.norm(params[0], axis=1, keepdims=True)
                params[0] *= np.maximum(0, 1 - stride * sparsity / np.maximum(norms, 1e-12)).astype(np.float32)
    embeddings, softmax, bias = params
    told_apart = (embeddings @ (softmax[:, 1] - softmax[:, 0])) / spread
    numbers = np.zeros(BUCKETS)
    numbers[buckets] = told_apart
    return np.append(numbers, bias[1] - bias[0] - centre @ told_apart)


def train(labelled: DataFrame) -> np.ndarray:
    """Fit to doc_id, text and toxic of a bounded sample, in one task.

    Without any row the model finds nothing toxic.
    """
    def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([*batches]).sort_values(["doc_id", "toxic"])
        model = fit([t or "" for t in rows["text"]], rows["toxic"].to_numpy(int))
        yield pd.DataFrame({"model": [model.tobytes()]})

    one = labelled.coalesce(1).mapInPandas(fitted, "model binary").collect()
    return np.frombuffer(one[0]["model"]) if one else np.append(np.zeros(BUCKETS), -5.0)


def sample(docs: DataFrame, labels: DataFrame, most: tuple[int, int] = (3_000, 1_500)) -> DataFrame:
    """At most so many clean and toxic documents with their texts, by a hash of their ids.

    Only the chosen ids, whose number is bounded, are sent to the documents.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic").distinct()
    chosen = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most[k]) for k in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").repartition(1)


class WordNumbers(dict):
    """Each word's number, worked out when the word is first met."""

    def __init__(self, numbers: np.ndarray):
        self.telling = {int(b): float(numbers[b]) for b in np.flatnonzero(numbers)}

    def __missing__(self, word: str) -> float:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        parts = subwords(word)
        self[word] = value = sum(self.telling[p] for p in parts if p in self.telling) / len(parts)
        return value


def scorer(model: np.ndarray) -> Callable[[pd.Series], np.ndarray]:
    """A function from whole texts to scores from 0 to 1."""
    known, bias = WordNumbers(model[:-1]), float(model[-1])

    def scores(texts: pd.Series) -> np.ndarray:
        means = []
        for text in texts:
            words = WORD.findall((text or "").lower())
            means.append(sum(map(known.__getitem__, words)) / max(1, len(words)))
        return 1 / (1 + np.exp(-np.clip(np.array(means, float) + bias, -30, 30)))

    return scores


def score(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """Return doc_id and ``score`` from 0 to 1 for every whole text.

    A text without words, null included, gets the score of the bias alone.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scores = scorer(sent.value)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores(batch["text"])})

    return docs.select("doc_id", "text").mapInPandas(scored, "doc_id long, score double")


def without_toxic(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents that score below ``least``, all columns unchanged."""
    sent = docs.sparkSession.sparkContext.broadcast(train(sample(docs, labels)))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = scorer(sent.value)
        for batch in batches:
            yield batch.filter(pa.array(scores(batch.column("text").to_pandas()) < least))

    return docs.mapInArrow(clean, docs.schema)


def apart(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept from training, as one in five is."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model fitted to the labels that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = train(sample(docs, labels.where(~apart())))
    return score(docs, model).select(
        "doc_id", apart().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
