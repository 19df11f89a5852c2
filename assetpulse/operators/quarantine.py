"""Quarantine: every landed reading or event that cleaning rejects, with all reasons.

Per feed, silver rows + quarantined rows + duplicate rows = landed rows. Equal
rows are rejected for the same reasons, so repeats are looked for among the
rejected rows only. The first row of each group is found with a map-side
combined aggregate, and rows are matched back by their unique ``ingest_seq``,
so that join never keys on a large group of copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assetpulse.functions import rules as R
from assetpulse.operators.cleaning import compare_digest, event_compare_key, telemetry_compare_key
from assetpulse.sources.json_feed import record_findings
from assetpulse.sources.reading_files import file_records


def _firsts(df: DataFrame, key: Column) -> DataFrame:
    """Rows that are the first (lowest ``ingest_seq``) of their group of equals."""
    first_seqs = df.groupBy(compare_digest(key).alias("_k")).agg(F.min("ingest_seq").alias("_first"))
    return df.join(first_seqs, df["ingest_seq"] == first_seqs["_first"], "left_semi")


def _with_registered_flag(df: DataFrame, ids: DataFrame) -> DataFrame:
    r = ids.select(F.col("asset_id").alias("_rid"), F.lit(True).alias("_reg"))
    return df.join(r, df["asset_id"] == r["_rid"], "left").drop("_rid")


def _reasons(checks: list[tuple[str, Column]]) -> Column:
    return F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in checks]))


def telemetry_rejects(telemetry_b: DataFrame, ids: DataFrame) -> DataFrame:
    """Non-duplicate readings that silver drops: full landed values plus ``reasons``."""
    rows = _with_registered_flag(telemetry_b, ids)
    temp = R.number_value("temperature")
    power = R.number_value("power_consumption")
    reasons = _reasons([
        ("unknown_asset", F.col("_reg").isNull()),
        ("invalid_timestamp", ~R.is_valid_time("timestamp")),
        ("temperature_missing", temp.isNull()),
        ("temperature_out_of_range", R.out_of_range(temp, R.TEMPERATURE_RANGE)),
        ("power_missing", power.isNull()),
        ("power_out_of_range", R.out_of_range(power, R.POWER_RANGE)),
    ])
    rejected = R.computed_once(rows, [reasons.alias("reasons")]).drop("_reg").where(F.size("reasons") > 0)
    return _firsts(rejected, telemetry_compare_key(rejected))


def event_rejects(events_b: DataFrame, ids: DataFrame) -> DataFrame:
    """Non-duplicate events that silver drops: full landed values plus ``reasons``."""
    rows = _with_registered_flag(events_b, ids)
    reasons = _reasons([
        ("unknown_asset", F.col("_reg").isNull()),
        ("invalid_timestamp", ~R.is_valid_time("timestamp")),
    ])
    rejected = R.computed_once(rows, [reasons.alias("reasons")]).drop("_reg").where(F.size("reasons") > 0)
    return _firsts(rejected, event_compare_key())


def quarantine_rows(telemetry_b: DataFrame, events_b: DataFrame, ids: DataFrame) -> DataFrame:
    """(feed, ingest_seq, reasons) of every rejected, non-duplicate landed row."""
    t = telemetry_rejects(telemetry_b, ids).select(
        F.lit("telemetry").alias("feed"), "ingest_seq", "reasons")
    e = event_rejects(events_b, ids).select(F.lit("events").alias("feed"), "ingest_seq", "reasons")
    return t.unionByName(e)


SEVERE_MISMATCH_SHARE = 0.5
BATCH_KEYS = ("feed", "source", "batch_hour")


def json_records_by_batch(json_raw: DataFrame) -> DataFrame:
    """JSON records with their batch (gateway, landing hour) and a mismatch flag.

    A record mismatches when it is unreadable, misses an expected field or
    carries one of the wrong kind; extra fields are harmless.
    """
    return record_findings(json_raw).select(
        "*", F.lit("json").alias("feed"), F.col("gateway_id").alias("source"),
        F.date_trunc("hour", "received_at").alias("batch_hour"),
        F.exists("findings", lambda f: f["finding"] != "unexpected_field").alias("mismatch"))


def text_records_by_batch(telemetry_b: DataFrame) -> DataFrame:
    """Text readings with their batch (landing hour) and a mismatch flag.

    A reading mismatches when its time is not a valid instant or a measure is
    present but does not read as a number.
    """
    mismatch = ~R.is_valid_time("timestamp")
    for m in R.MEASURES:
        mismatch = mismatch | (F.col(m).isNotNull() & ~R.is_number(m))
    return telemetry_b.select(
        "*", F.lit("telemetry").alias("feed"), F.lit(None).cast("string").alias("source"),
        F.date_trunc("hour", "ingested_at").alias("batch_hour"), mismatch.alias("mismatch"))


def file_records_by_batch(files: DataFrame) -> DataFrame:
    """Records of landed reading files with their batch (the file) and a mismatch flag.

    A record mismatches when it is cut off, misses an expected field or has a
    measure that is not a number.
    """
    names = files.select("file_seq", F.col("file_name").alias("source"), F.date_trunc("hour", "landed_at").alias("batch_hour"))
    return file_records(files).join(names, "file_seq").withColumn("feed", F.lit("files"))


def batch_verdicts(records: DataFrame, threshold: float = SEVERE_MISMATCH_SHARE) -> DataFrame:
    """Per landed batch: records, mismatched records, their share and whether to divert it."""
    stats = records.groupBy(*BATCH_KEYS).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("mismatch")).alias("mismatched_records"))
    share = F.col("mismatched_records") / F.col("records")
    return stats.select("*", share.alias("mismatch_share"),
                        (share > F.lit(threshold)).alias("diverted"))


def with_verdict(records: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Each record with its batch's ``diverted`` flag (one verdict row per batch)."""
    v = verdicts.select(*BATCH_KEYS, "diverted")
    return records.join(v, [records[k].eqNullSafe(v[k]) for k in BATCH_KEYS], "inner").drop(
        *[v[k] for k in BATCH_KEYS])
