"""From raw documents to token ids, in four steps that each write their result.

Toxic documents go, one of each group of near duplicates stays, the sources
are mixed to their target weights in the order of training, and what remains
is encoded.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetpulse.llm.curriculum import mix, reading_order
from assetpulse.llm.near_duplicates import near_duplicates
from assetpulse.llm.pieces import encode_documents, with_digests
from assetpulse.llm.toxicity import without_toxic
from assetpulse.session import new_work_dir


def in_small_batches(spark: SparkSession) -> None:
    """Hand Python a thousand rows at a time: texts can be long, and its workers stay from step to step."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1000)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier fitted to the given labels finds clean."""
    in_small_batches(spark)
    return without_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the first by id, of each group linked by runs of five words.

    Rows that repeat both id and text count as one. Without an id, only those go.
    """
    in_small_batches(spark)
    copies = near_duplicates(docs.where("doc_id is not null")).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's target asks, in the order of training."""
    used = ["doc_id", "text", "source"]
    # Packed, the other columns cannot clash with those that mix() adds.
    packed = docs.select(*used, F.struct(*(c for c in docs.columns if c not in used)).alias("_others"))
    return reading_order(mix(packed)).orderBy("position", "doc_id").select(
        *(c if c in used else F.col("_others")[c].alias(c) for c in docs.columns))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids with the vocabulary in TOKENIZER_DIR, the texts they decode to, and digests of both."""
    return with_digests(encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all steps to the documents below ``sf_dir``; each is stored and read again."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, step) in enumerate(STAGES):
        step(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
