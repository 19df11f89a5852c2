"""Landed reading files as one clean table, without the files that do not fit the schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assetpulse.functions import rules as R
from assetpulse.operators import cleaning
from assetpulse.operators.quarantine import SEVERE_MISMATCH_SHARE
from assetpulse.session import shared_root
from assetpulse.sources.feeds import TELEMETRY_PAYLOAD
from assetpulse.sources.loads import LoadedTables
from assetpulse.sources.reading_files import PLACE, file_records

SILVER = ("file_seq bigint, record_no bigint, timestamp timestamp, site_id string, building_id string, asset_id string, "
          "sensor_id string, temperature double, humidity double, pressure double, vibration double, "
          "power_consumption double, operating_mode string")
QUARANTINE = "file_seq bigint, record_no bigint, record string, reasons array<string>"


def file_verdicts(records: DataFrame, threshold: float = SEVERE_MISMATCH_SHARE) -> DataFrame:
    """Per file: records, mismatched records, their share, and whether to divert the file.

    ``records`` is the result of ``file_records``. A file is diverted when more
    than ``threshold`` of its records do not fit the telemetry schema.
    """
    share = F.col("mismatched_records") / F.col("records")
    return records.groupBy("file_seq").agg(
        F.count("*").alias("records"), F.count_if("mismatch").alias("mismatched_records")).select(
        "*", share.alias("mismatch_share"), (share > threshold).alias("diverted"))


def reject_reasons(registered: str) -> Column:
    """Why a record is not loaded, beside being a repeat; empty if it is."""
    checks = {
        "diverted_file": F.col("diverted"), "broken_record": ~F.col("whole"),
        "unknown_asset": F.col("whole") & F.col(registered).isNull(),
        "invalid_timestamp": F.col("whole") & F.col("_ts").isNull()}
    for short, measure, valid in (("temperature", "temperature", R.TEMPERATURE_RANGE), ("power", "power_consumption", R.POWER_RANGE)):
        checks[f"{short}_missing"] = F.col("whole") & F.col(measure).isNull()
        checks[f"{short}_out_of_range"] = R.out_of_range(F.col(measure), valid)
    return F.array_compact(F.array(*[F.when(check, F.lit(name)) for name, check in checks.items()]))


def reading_digest() -> Column:
    """A digest of all fields of a clean reading; equal readings have equal ones."""
    # Adding 0.0 turns -0.0 into 0.0, so equal numbers also print alike.
    fields = [(F.col(c) + 0.0).alias(c) if c in R.MEASURES else F.col(c) for c in TELEMETRY_PAYLOAD]
    return F.md5(cleaning.compare_text(F.struct(*fields)))


def load_files(files: DataFrame, ids: DataFrame, root: str) -> DataFrame:
    """Add landed files to the clean readings below ``root`` and return all of these.

    Files loaded before are left out, so a rerun adds nothing. Of records equal
    in every field, also across files and formats, the first landed stays; those
    of diverted files do not count. Rejected records go to ``quarantine`` with
    their reasons, and ``files`` keeps the verdict on each file.
    """
    spark = files.sparkSession
    tables = LoadedTables(spark, root)
    new = files.join(tables.read("files", "file_seq bigint"), "file_seq", "left_anti")
    if new.isEmpty():
        return tables.read("silver", SILVER)
    shared_root(spark)
    records = R.computed_once(file_records(new), [R.parse_time("timestamp").alias("_ts")]).checkpoint()
    verdicts = file_verdicts(records)
    listed = new.select("file_seq", "file_name", "format", "landed_at").join(verdicts, "file_seq", "left")
    tables.add("files", listed, F.to_date("landed_at"))

    known = ids.select(F.col("asset_id").alias("_known"))
    judged = (records.join(verdicts.select("file_seq", "diverted"), "file_seq")
              .join(known, F.col("asset_id") == F.col("_known"), "left")
              .withColumn("reasons", reject_reasons("_known")).checkpoint())
    tables.add("quarantine", judged.where(F.size("reasons") > 0).select(*PLACE, "record", "reasons"), F.lit(None))

    firsts = (judged.where(F.size("reasons") == 0).withColumn("timestamp", F.col("_ts"))
              .groupBy(*TELEMETRY_PAYLOAD).agg(F.min(F.struct(*PLACE)).alias("_first")))
    dates = {str(r["date"]) for r in judged.select(F.to_date("_ts").alias("date")).distinct().collect()}
    stored = tables.read("silver", SILVER, dates).select(reading_digest().alias("_digest"))
    fresh = firsts.join(stored, reading_digest() == F.col("_digest"), "left_anti")
    tables.add("silver", fresh.select("_first.*", *TELEMETRY_PAYLOAD), F.to_date("timestamp"))
    tables.publish(tables.load, {})
    return tables.read("silver", SILVER)
