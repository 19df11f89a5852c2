"""Structured Streaming jobs over the landed feeds.

Raw readings and events are read as file streams in landing order. Each job
keeps its progress in a checkpoint and its state in stored tables below one
store folder, and writes every micro-batch with ``foreachBatch`` so that a
batch and its replay store the same partitions:

* ``stream_bronze`` appends raw readings to a bronze table (exactly once via
  the file sink's commit log).
* ``run_telemetry_silver`` / ``run_events_silver`` validate and deduplicate
  each batch against the static registry. A row repeats only when an equal row
  arrived at most an hour earlier by ``ingested_at``; late readings are
  flagged against the newest reading landed so far and kept.
* Gold refreshers recompute the dates a batch touched from the stored silver
  rows and overwrite only those date partitions, so late rows reopen old
  hours and days and a replay changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assetpulse.functions import rules as R
from assetpulse.operators import gold
from assetpulse.operators.cleaning import (compare_text, event_compare_key, keep_registered,
                                           telemetry_compare_key)
from assetpulse.plans.landing import gold_from
from assetpulse.sources.feeds import (EVENTS_RAW_SCHEMA, TELEMETRY_PAYLOAD, TELEMETRY_RAW_SCHEMA, events_bronze,
                                      telemetry_bronze)
from assetpulse.streaming.incremental import (first_within, hour_bucket, overwrite_partitions,
                                              read_or_empty, running_max)

Refresher = Callable[[SparkSession, str, list, int], None]

# The aggregates that new readings, and those that new events, can change.
GOLD_OF_READINGS = ("hourly_energy", "daily_asset_utilization", "daily_environment", "site_daily_metrics",
                    "building_daily_metrics", "asset_daily_metrics")
GOLD_OF_EVENTS = ("daily_fault_stats", "site_daily_metrics", "building_daily_metrics", "asset_daily_metrics")

SILVER_TELEMETRY_SCHEMA = T.StructType([
    T.StructField("ingest_seq", T.LongType()), T.StructField("timestamp", T.TimestampType()),
    *[T.StructField(c, T.StringType()) for c in ("site_id", "building_id", "asset_id", "sensor_id")],
    *[T.StructField(m, T.DoubleType()) for m in R.MEASURES],
    T.StructField("operating_mode", T.StringType()), T.StructField("is_late", T.BooleanType()),
    T.StructField("date", T.DateType()), T.StructField("batch_id", T.LongType()),
])
SILVER_EVENTS_SCHEMA = T.StructType([
    T.StructField("ingest_seq", T.LongType()), T.StructField("event_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    *[T.StructField(c, T.StringType()) for c in ("asset_id", "event_type", "severity", "message")],
    T.StructField("date", T.DateType()), T.StructField("batch_id", T.LongType()),
])
PROGRESS_SCHEMA = T.StructType([T.StructField("max_valid_ts", T.TimestampType()),
                                T.StructField("batch_id", T.LongType())])


def feed_source(root: str, name: str) -> str:
    """Stream path of a landed feed table; the glob form accepts a file or a folder."""
    return f"{root}/{{{name}.parquet}}"


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_bronze(spark: SparkSession, source: str, store: str,
                  max_files_per_trigger: int | None = None) -> str:
    """Append raw readings to ``store/bronze_telemetry`` exactly once; returns its path."""
    raw = read_stream(spark, source, TELEMETRY_RAW_SCHEMA, max_files_per_trigger)
    path = f"{store}/bronze_telemetry"
    query = (telemetry_bronze(raw).writeStream.format("parquet")
             .option("path", path)
             .option("checkpointLocation", f"{store}/_checkpoints/bronze_telemetry")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return path


def _prior(spark: SparkSession, path: str, schema: T.StructType, batch_id: int) -> DataFrame:
    return read_or_empty(spark, path, schema).where(F.col("batch_id") < batch_id)


def _fresh_seqs(spark: SparkSession, batch: DataFrame, key: F.Column, seen_path: str,
                batch_id: int) -> DataFrame:
    """``ingest_seq`` of batch rows repeating no equal row of the last hour.

    Records the batch's keys as seen (idempotently, under its batch id) so
    later batches can look back at them.
    """
    # A digest stands for the whole row: it is what is stored, shuffled and sorted.
    keyed = batch.select(F.unhex(F.sha2(compare_text(key).cast("binary"), 256)).alias("_k"), F.col("ingested_at").alias("_t"), "ingest_seq")
    seen_schema = T.StructType([T.StructField("_k", T.BinaryType())] + [
        T.StructField(n, t) for n, t in (("ingest_seq", T.LongType()), ("_t", T.TimestampType()),
                                         ("_hb", T.LongType()), ("_day", T.LongType()),
                                         ("batch_id", T.LongType()))])
    record = keyed.withColumn("_hb", hour_bucket(F.col("_t"))).withColumn(
        "_day", F.floor(F.col("_hb") / 24).cast("long")).withColumn(
        "batch_id", F.lit(batch_id).cast("long"))
    # Partitioned by day, so the look back below reads only the last day or two of state
    # however long the stream has run.
    overwrite_partitions(record, seen_path, "_day", "batch_id")
    mine = read_or_empty(spark, seen_path, seen_schema).where(F.col("batch_id") == batch_id)
    first_bucket = mine.agg(F.min("_hb")).first()[0]
    prior = _prior(spark, seen_path, seen_schema, batch_id)
    if first_bucket is not None:
        # Only the previous hour bucket and later can hold an equal row within an hour.
        lowest = first_bucket - 1
        prior = prior.where((F.col("_day") >= F.lit(lowest // 24)) & (F.col("_hb") >= lowest))
    # Half of the digest is enough to tell the rows of an hour or two apart, and moves less.
    rows = mine.unionByName(prior).select(F.substring("_k", 1, 16).alias("_k"), "_t", "ingest_seq")
    return first_within(rows).join(mine.select("ingest_seq"), "ingest_seq", "left_semi")


def run_telemetry_silver(spark: SparkSession, source: str, registry_ids: DataFrame, store: str,
                         refreshers: tuple[Refresher, ...] = (),
                         max_files_per_trigger: int | None = None,
                         late_hours: int = R.LATE_AFTER_HOURS) -> str:
    """Validate, deduplicate and flag streamed readings into ``store/silver_telemetry``."""
    silver_path = f"{store}/silver_telemetry"
    seen_path = f"{store}/state/seen_telemetry"
    progress_path = f"{store}/state/progress_telemetry"
    quarantine_path = f"{store}/quarantine_telemetry"
    ids = registry_ids.cache()

    def handle(raw: DataFrame, batch_id: int) -> None:
        # Parse and judge every reading once and keep the batch for the several passes below.
        # Equal readings have equal reasons, so it makes no difference that repeats are judged too.
        bronze = R.computed_once(telemetry_bronze(raw), [
            R.parse_time("timestamp").alias("_ts"),
            *[R.number_value(m).alias(f"_{m}") for m in R.MEASURES],
        ])
        temp, power = F.col("_temperature"), F.col("_power_consumption")
        registered = ids.select(F.col("asset_id").alias("_reg")).distinct()
        reasons = F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in (
            ("unknown_asset", F.col("_reg").isNull()),
            ("invalid_timestamp", F.col("_ts").isNull()),
            ("temperature_missing", temp.isNull()),
            ("temperature_out_of_range", R.out_of_range(temp, R.TEMPERATURE_RANGE)),
            ("power_missing", power.isNull()),
            ("power_out_of_range", R.out_of_range(power, R.POWER_RANGE)))]))
        judged = bronze.join(registered, F.col("asset_id") == F.col("_reg"), "left").withColumn(
            "reasons", reasons).drop("_reg").cache()
        carry = _prior(spark, progress_path, PROGRESS_SCHEMA, batch_id).agg(
            F.max("max_valid_ts").alias("_carry"))
        # Only numbers and times are sorted and joined here; the readings themselves move once, below.
        flagged = running_max(judged.select("ingest_seq", "_ts"), "ingest_seq", "_ts", "_m").crossJoin(F.broadcast(carry))
        late = F.coalesce(F.col("_ts") < F.greatest("_m", "_carry")
                          - F.make_dt_interval(F.lit(0), F.lit(late_hours)), F.lit(False))
        flagged = flagged.select("ingest_seq", late.alias("is_late"))
        seqs = _fresh_seqs(spark, judged, telemetry_compare_key(judged), seen_path, batch_id)
        fresh = flagged.join(seqs, "ingest_seq", "left_semi").cache()
        batch = F.lit(batch_id).cast("long").alias("batch_id")
        # Clean readings go on without the text of their measures, which only the quarantine keeps.
        kept = judged.where(F.size("reasons") == 0).select(
            "ingest_seq", F.col("_ts").alias("timestamp"), "site_id", "building_id", "asset_id",
            "sensor_id", *[F.col(f"_{m}").alias(m) for m in R.MEASURES], "operating_mode",
        ).join(fresh, "ingest_seq").select("*", F.to_date("timestamp").alias("date"), batch)
        overwrite_partitions(kept, silver_path, "date", "batch_id")
        rejected = judged.where(F.size("reasons") > 0).select(
            "ingest_seq", *TELEMETRY_PAYLOAD, "ingested_at", "reasons").join(fresh, "ingest_seq").select(
            "ingest_seq", *TELEMETRY_PAYLOAD, "ingested_at", "is_late", "reasons", batch)
        overwrite_partitions(rejected, quarantine_path, "batch_id")
        newest = judged.agg(F.max("_ts").alias("max_valid_ts")).crossJoin(carry).select(
            F.greatest("max_valid_ts", "_carry").alias("max_valid_ts"),
            F.lit(batch_id).cast("long").alias("batch_id"))
        overwrite_partitions(newest, progress_path, "batch_id")
        # One row per calendar date of the batch: a small, bounded collect.
        stored = read_or_empty(spark, silver_path, SILVER_TELEMETRY_SCHEMA).where(F.col("batch_id") == batch_id)
        dates = [r[0] for r in stored.select("date").distinct().collect()]
        fresh.unpersist()
        judged.unpersist()
        for refresh in refreshers:
            refresh(spark, store, dates, batch_id)

    raw = read_stream(spark, source, TELEMETRY_RAW_SCHEMA, max_files_per_trigger)
    _run(raw, handle, f"{store}/_checkpoints/silver_telemetry")
    return silver_path


def run_events_silver(spark: SparkSession, source: str, registry_ids: DataFrame, store: str,
                      refreshers: tuple[Refresher, ...] = (),
                      max_files_per_trigger: int | None = None) -> str:
    """Validate and deduplicate streamed events into ``store/silver_events``."""
    silver_path = f"{store}/silver_events"
    seen_path = f"{store}/state/seen_events"
    ids = registry_ids.cache()

    def handle(raw: DataFrame, batch_id: int) -> None:
        bronze = events_bronze(raw).cache()
        seqs = _fresh_seqs(spark, bronze, event_compare_key(), seen_path, batch_id)
        fresh = bronze.join(seqs, "ingest_seq", "left_semi")
        kept = keep_registered(fresh.withColumn("_ts", R.parse_time("timestamp")), ids).where(
            F.col("_ts").isNotNull()).select(
            "ingest_seq", "event_id", F.col("_ts").alias("timestamp"), "asset_id", "event_type",
            "severity", "message", F.to_date("_ts").alias("date"),
            F.lit(batch_id).cast("long").alias("batch_id")).cache()
        overwrite_partitions(kept, silver_path, "date", "batch_id")
        dates = [r[0] for r in kept.select("date").distinct().collect()]
        kept.unpersist()
        bronze.unpersist()
        for refresh in refreshers:
            refresh(spark, store, dates, batch_id)

    raw = read_stream(spark, source, EVENTS_RAW_SCHEMA, max_files_per_trigger)
    _run(raw, handle, f"{store}/_checkpoints/silver_events")
    return silver_path


def _silver_on(spark: SparkSession, store: str, name: str, schema: T.StructType,
               dates: list) -> DataFrame:
    """Stored silver rows of the given dates; the date filter prunes partitions."""
    return read_or_empty(spark, f"{store}/{name}", schema).where(F.col("date").isin(dates))


def refresh_hourly_energy(spark: SparkSession, store: str, dates: list, batch_id: int) -> None:
    """Recompute the hourly energy of the touched dates from stored silver readings."""
    if not dates:
        return
    rows = _silver_on(spark, store, "silver_telemetry", SILVER_TELEMETRY_SCHEMA, dates)
    hourly = gold.hourly_energy(rows).withColumn("date", F.to_date("timestamp"))
    overwrite_partitions(hourly, f"{store}/gold/hourly_energy", "date")


def refresh_asset_daily_metrics(spark: SparkSession, store: str, dates: list,
                                batch_id: int) -> None:
    """Recompute per-asset daily metrics of the touched dates from both silver stores."""
    if not dates:
        return
    t = _silver_on(spark, store, "silver_telemetry", SILVER_TELEMETRY_SCHEMA, dates)
    e = _silver_on(spark, store, "silver_events", SILVER_EVENTS_SCHEMA, dates)
    daily = gold.asset_daily_metrics(t, e)
    overwrite_partitions(daily, f"{store}/gold/asset_daily_metrics", "date")


def gold_refresher(assets: DataFrame, names: tuple[str, ...]) -> Refresher:
    """Recompute the named aggregates of the touched dates from both silver stores."""

    def refresh(spark: SparkSession, store: str, dates: list, batch_id: int) -> None:
        if not dates:
            return
        tables = gold_from(_silver_on(spark, store, "silver_telemetry", SILVER_TELEMETRY_SCHEMA, dates),
                           _silver_on(spark, store, "silver_events", SILVER_EVENTS_SCHEMA, dates), assets)
        for name in names:
            rows = tables[name]
            if "date" not in rows.columns:
                rows = rows.withColumn("date", F.to_date("timestamp"))
            overwrite_partitions(rows, f"{store}/gold/{name}", "date")

    return refresh


def stream_gold(spark: SparkSession, readings: str, events: str, registry_ids: DataFrame, assets: DataFrame,
                store: str, max_files_per_trigger: int | None = None) -> dict[str, DataFrame]:
    """Keep the seven gold aggregates current below ``store/gold``; returns them as stored."""
    run_telemetry_silver(spark, readings, registry_ids, store, (gold_refresher(assets, GOLD_OF_READINGS),),
                         max_files_per_trigger)
    run_events_silver(spark, events, registry_ids, store, (gold_refresher(assets, GOLD_OF_EVENTS),),
                      max_files_per_trigger)
    shapes = gold_from(spark.createDataFrame([], SILVER_TELEMETRY_SCHEMA),
                       spark.createDataFrame([], SILVER_EVENTS_SCHEMA), assets)
    return {name: read_or_empty(spark, f"{store}/gold/{name}", shape.schema).select(*shape.columns)
            for name, shape in shapes.items()}


def silver_telemetry_table(spark: SparkSession, store: str) -> DataFrame:
    return read_or_empty(spark, f"{store}/silver_telemetry", SILVER_TELEMETRY_SCHEMA).select(
        "ingest_seq", "timestamp", "site_id", "building_id", "asset_id", "sensor_id",
        *R.MEASURES, "operating_mode", "is_late")


def silver_events_table(spark: SparkSession, store: str) -> DataFrame:
    return read_or_empty(spark, f"{store}/silver_events", SILVER_EVENTS_SCHEMA).select(
        "ingest_seq", "event_id", "timestamp", "asset_id", "event_type", "severity", "message")


def gold_table(spark: SparkSession, store: str, name: str, columns: list[str]) -> DataFrame:
    """A stored aggregate; without any valid reading or event yet it is empty."""
    telemetry = spark.createDataFrame([], SILVER_TELEMETRY_SCHEMA)
    events = spark.createDataFrame([], SILVER_EVENTS_SCHEMA)
    shape = {"hourly_energy": gold.hourly_energy(telemetry),
             "asset_daily_metrics": gold.asset_daily_metrics(telemetry, events)}[name].schema
    return read_or_empty(spark, f"{store}/gold/{name}", shape).select(*columns)
