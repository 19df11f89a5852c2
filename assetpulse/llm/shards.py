"""Sharding by a k-d tree over what is known of each text.

The tree halves the bytes again and again, each time along the measure that
varies most within the part, so that a shard holds documents of one kind and
all shards weigh the same. Every measure, and the hash that settles ties,
depends on the text alone: equal texts always share a shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assetpulse.llm.common import running_totals, stored

#: Log of the size, share of bytes beyond ASCII, share of blanks.
MEASURES = ("_log_size", "_beyond_ascii", "_blanks")
#: Bits of a sort key: 30 of the measure, then 32 of the text's hash.
KEY_BITS, DIGIT_BITS = 62, 12


def measured(docs: DataFrame) -> DataFrame:
    """Id, size in bytes plus one, checksum and measures of every document."""
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text)
    per_byte = lambda n: n / F.greatest(size, F.lit(1))
    return docs.select(
        "doc_id", (size + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).bitwiseAND(F.lit(0xFFFFFFFF)).alias("_tie"),
        F.log2(size + F.lit(1.0)).alias("_log_size"),
        per_byte(size - F.char_length(text)).alias("_beyond_ascii"),
        per_byte(size - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))).alias("_blanks"))


def sort_key(measure: str, low: float, high: float) -> Column:
    """A measure's place between two bounds, then the hash, in one whole number."""
    place = (F.col(measure) - low) / ((high - low) or 1.0)
    return F.shiftleft(F.floor(F.greatest(F.lit(0.0), F.least(F.lit(1.0), place)) * (2**30 - 1)).cast("long"), 32) \
        + F.col("_tie")


def choose(parts: dict[int, Column], part: Column) -> Column:
    """The column of ``parts`` that belongs to a row's part, else null."""
    out = F.lit(None)
    for k, value in parts.items():
        out = F.when(part == k, value).otherwise(out)
    return out


def weighted_splits(rows: DataFrame, goals: dict[int, float]) -> dict[int, int]:
    """For each part the key below which rows weigh nearest to ``goals``.

    ``rows`` has part, key and size. Each pass sums the bytes of all parts by
    the next 12 bits of the key, finds the digit in which the goal lies and
    looks only there in the next one. It ends when no more than a thousandth
    of the goal is in doubt.
    """
    prefix, open_goals = {k: 0 for k in goals}, dict(goals)
    for shift in (*range(KEY_BITS - DIGIT_BITS, 0, -DIGIT_BITS), 0):
        width = min(DIGIT_BITS, KEY_BITS - shift) if shift else KEY_BITS % DIGIT_BITS or DIGIT_BITS
        above = shift + width
        here = choose({k: F.lit(prefix[k]) for k in open_goals}, F.col("part"))
        sums = (rows.where(F.shiftright("key", above) == here)
                .groupBy("part", F.shiftright("key", shift).alias("digit")).agg(F.sum("size").alias("bytes")))
        before = F.sum("bytes").over(Window.partitionBy("part").orderBy("digit")) - F.col("bytes")
        goal = choose({k: F.lit(v) for k, v in open_goals.items()}, F.col("part"))
        found = (sums.withColumn("before", before).where(F.col("before") < goal)
                 .groupBy("part").agg(F.max(F.struct("digit", "before", "bytes")).alias("at")).collect())
        for row in found:  # one row per part
            k, at = row["part"], row["at"]
            if shift == 0 or at["bytes"] <= goals[k] / 1000:
                # Whichever edge of the digit lies nearer.
                upper = open_goals[k] - at["before"] > at["bytes"] / 2
                prefix[k] = (at["digit"] + upper) << shift
                del open_goals[k]
            else:
                open_goals[k] -= at["before"]
                prefix[k] = at["digit"]
        if not open_goals:
            break
    return {k: prefix[k] if k not in open_goals else 0 for k in goals}


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal bytes.

    ``docs`` needs doc_id and text. Returns doc_id, size (bytes of the text
    plus one; a null text has none), text_crc32, shard from 0 and slot, which
    numbers a shard's documents from 0 without gaps. A text whose copies weigh
    more than a shard still stays in one, which is then the heavier. An empty
    table gives no rows.
    """
    rows = stored(measured(docs)).withColumn("part", F.lit(0))
    counts = {0: shards}
    while open_parts := {k: n for k, n in counts.items() if n > 1}:
        spans = {r["part"]: r for r in rows.where(F.col("part").isin(list(open_parts))).groupBy("part").agg(
            F.sum("size").alias("bytes"),
            *(f(m).alias(f"{f.__name__}{m}") for m in MEASURES for f in (F.min, F.max))).collect()}
        if not spans:
            break
        whole = spans[0] if 0 in spans and len(counts) == 1 else whole
        widest = {k: max(MEASURES, key=lambda m: (r[f"max{m}"] - r[f"min{m}"]) / ((whole[f"max{m}"] - whole[f"min{m}"]) or 1))
                  for k, r in spans.items()}
        keys = choose({k: sort_key(widest[k], r[f"min{widest[k]}"], r[f"max{widest[k]}"])
                       for k, r in spans.items()}, F.col("part"))
        keyed = rows.withColumn("key", keys)
        goals = {k: r["bytes"] * (open_parts[k] // 2) / open_parts[k] for k, r in spans.items()}
        cuts = weighted_splits(keyed.where(F.col("key").isNotNull()).select("part", "key", "size"), goals)
        moved = choose({k: F.when(F.col("key") >= F.lit(cut), k + open_parts[k] // 2).otherwise(k)
                        for k, cut in cuts.items()}, F.col("part"))
        rows = stored(keyed.withColumn("part", F.coalesce(moved, F.col("part"))).drop("key"))
        for k, n in open_parts.items():
            counts[k], counts[k + n // 2] = n // 2, n - n // 2
    ordered = rows.select("doc_id", "size", "text_crc32", F.col("part").alias("shard"),
                          F.xxhash64("doc_id", "_tie").alias("_order"), F.lit(1).alias("_one"))
    return running_totals(ordered, "shard", "_order", "_one", "slot").drop("_order", "_one")


def documents_in_equal_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return assign_shards(docs, 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
