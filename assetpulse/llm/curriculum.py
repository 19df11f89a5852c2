"""Mixing sources to target weights along a training run.

Every source gets a target number of words. Its weight may rise or fall while
training goes on; the integral of that schedule says how much of the target is
due by any moment. Inverting it turns a document's place in its source's
stream of words into a moment of the run, and sorting by that moment gives the
order in which documents are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assetpulse.llm.common import WORD_PATTERN, running_totals

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: How far each weight lies above its mean at the start, and below it at the end.
TILTS = (0.5, 0.0, -0.5)


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0,
                   weights: tuple[float, ...] = WEIGHTS,
                   tilts: tuple[float, ...] = TILTS) -> DataFrame:
    """One row per source with its size, its target and the tilt of its schedule.

    Sources divide ``share`` times the size of all documents by weight. None
    gets more than ``most`` times its own size; what it leaves is divided again
    among the others by weight. That settles at one level: targets are
    ``level * weight`` or the source's limit, whichever is less. The sources
    that reach their limit are those with the least limit for their weight, so
    one pass in that order finds the level. The table has a row per source.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("_ratio", "source_rank")
    pick = lambda values: F.element_at(
        F.array(*map(F.lit, values)), (F.col("source_rank") % len(values) + 1).cast("int"))
    ranked = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("source_rank", F.row_number().over(by_name) - 1)
              .withColumn("_weight", pick(weights)).withColumn("tilt", pick(tilts))
              .withColumn("_limit", F.col("source_size") * most)
              .withColumn("_ratio", F.col("_limit") / F.col("_weight"))
              .withColumn("_goal", F.sum("source_size").over(everything) * share))
    spent = F.coalesce(F.sum("_limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("_weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    levels = (ranked.withColumn("_level", (F.col("_goal") - spent) / left)
              .withColumn("_place", F.row_number().over(by_limit)))
    first = F.min(F.when(F.col("_level") <= F.col("_ratio"), F.struct("_place", "_level"))).over(everything)
    return levels.select(
        "source", "source_rank", "source_size", "tilt",
        F.least("_limit", F.coalesce(first["_level"] * F.col("_weight"), F.col("_limit"))).alias("target"))


def moment(done: Column, tilt: Column) -> Column:
    """When a source has met the share ``done`` of its target, from 0 to 1.

    A weight that falls in a line from ``1 + tilt`` to ``1 - tilt`` has met
    ``(1 + tilt) * t - tilt * t^2`` by the moment ``t``; this is the inverse.
    """
    a = F.lit(1.0) + tilt
    return F.when(tilt == 0, done).otherwise(
        (a - F.sqrt(F.greatest(a * a - tilt * done * 4, F.lit(0.0)))) / (tilt * 2))


def mix(docs: DataFrame, share: float = 1.5, most: float = 2.0,
        weights: tuple[float, ...] = WEIGHTS, tilts: tuple[float, ...] = TILTS) -> DataFrame:
    """How many words of each document the mix takes, and when it is first read.

    ``docs`` needs doc_id, text and source; other columns are kept unless they
    bear the name of a result. A source's documents form a stream in the order
    of a hash of their ids, which is read again from its start until the target
    is met, so at most one document of a source is taken in part. ``position``
    is null for documents that are not taken. A null text has no words, a null
    source is a source of its own, and documents without words take no room:
    they are never taken. Rerunning gives the same rows.
    """
    made = ["size", "source_rank", "source_size", "tilt", "target", "taken", "position"]
    sized = (docs.drop(*made)
             .withColumn("size", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)).cast("long"))
             .withColumn("_order", F.xxhash64("doc_id", F.lit("mix"))))
    targets = source_targets(sized, share, most, weights, tilts).withColumnRenamed("source", "_source")
    placed = running_totals(
        sized.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"),
        "source_rank", "_order", "size", "_before")
    words = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(F.lit(0))
    rest = words - passes * F.col("source_size")
    return (placed
            .withColumn("taken", (passes * F.col("size") + F.greatest(
                F.lit(0), F.least(F.col("size"), rest - F.col("_before")))).cast("long"))
            .withColumn("position", F.when(F.col("taken") > 0, moment(
                F.least(F.lit(1.0), F.col("_before") / F.col("target")), F.col("tilt"))))
            .drop("_before", "_order"))


def reading_order(mixed: DataFrame) -> DataFrame:
    """One row for each time a document is read; sort by position for the order.

    A document taken in part is read whole when more than half of it is due.
    """
    times = F.floor(F.col("taken") / F.col("size") + 0.5).cast("int")
    again = (mixed.where("taken > 0")
             .withColumn("_pass", F.explode(F.when(times > 0, F.sequence(F.lit(0), times - 1)))))
    step = F.col("source_size") / F.col("target")
    # Later passes lie a whole source further along the same stream.
    start = F.col("position")
    done = (F.lit(1.0) + F.col("tilt")) * start - F.col("tilt") * start * start + F.col("_pass") * step
    return again.withColumn("position", moment(F.least(F.lit(1.0), done), F.col("tilt"))).drop("_pass")


def documents_to_target_weights(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents, sorted by when each is first read."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    return (mix(docs).select("doc_id", "size", "source_size", "target", "taken", "position", "source")
            .orderBy(F.col("position").asc_nulls_last(), "doc_id"))
