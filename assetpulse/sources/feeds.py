"""Raw feeds and their bronze form.

A landing folder holds one table per feed (``asset_registry``,
``telemetry_raw``, ``asset_events_raw``, ``telemetry_json``), each read with
a declared schema. Every value a device or operator sends stays text; only the
landing columns (``ingest_seq``, ``ingested_at``, ``received_at``) are typed.

Bronze keeps every landed row, repeats included, turns the missing-value
tokens into nulls and keeps ``ingest_seq``, the landing order that decides
which of two equal rows came first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assetpulse.functions.rules import null_tokens_to_null

ASSET_PAYLOAD = (
    "asset_id", "asset_name", "asset_type", "manufacturer", "installation_date",
    "site_id", "building_id", "parent_asset_id",
)
TELEMETRY_PAYLOAD = (
    "timestamp", "site_id", "building_id", "asset_id", "sensor_id", "temperature",
    "humidity", "pressure", "vibration", "power_consumption", "operating_mode",
)
EVENT_PAYLOAD = ("event_id", "timestamp", "asset_id", "event_type", "severity", "message")


def _text_schema(payload: tuple[str, ...], landed_at: str | None) -> T.StructType:
    fields = [T.StructField("ingest_seq", T.LongType(), False)]
    fields += [T.StructField(c, T.StringType(), True) for c in payload]
    if landed_at:
        fields.append(T.StructField(landed_at, T.TimestampType(), False))
    return T.StructType(fields)


ASSET_REGISTRY_SCHEMA = _text_schema(ASSET_PAYLOAD, None)
TELEMETRY_RAW_SCHEMA = _text_schema(TELEMETRY_PAYLOAD, "ingested_at")
EVENTS_RAW_SCHEMA = _text_schema(EVENT_PAYLOAD, "ingested_at")
TELEMETRY_JSON_SCHEMA = T.StructType([
    T.StructField("ingest_seq", T.LongType(), False),
    T.StructField("gateway_id", T.StringType(), False),
    T.StructField("received_at", T.TimestampType(), False),
    T.StructField("record", T.StringType(), False),
])

FEED_SCHEMAS = {
    "asset_registry": ASSET_REGISTRY_SCHEMA,
    "telemetry_raw": TELEMETRY_RAW_SCHEMA,
    "asset_events_raw": EVENTS_RAW_SCHEMA,
    "telemetry_json": TELEMETRY_JSON_SCHEMA,
}


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed feed from ``root/<name>.parquet`` with its declared schema."""
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(f"{root}/{name}.parquet")


@dataclass(frozen=True)
class Feeds:
    """The three raw feeds of one landing, as lazily read DataFrames."""

    assets: DataFrame
    telemetry: DataFrame
    events: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str) -> "Feeds":
        return cls(
            assets=read_feed(spark, root, "asset_registry"),
            telemetry=read_feed(spark, root, "telemetry_raw"),
            events=read_feed(spark, root, "asset_events_raw"),
        )


def _bronze(raw: DataFrame, payload: tuple[str, ...], landed_at: str | None) -> DataFrame:
    cols: list[Column] = [F.col("ingest_seq")]
    cols += [null_tokens_to_null(c).alias(c) for c in payload]
    if landed_at:
        cols.append(F.col(landed_at))
    return raw.select(*cols)


def assets_bronze(raw: DataFrame) -> DataFrame:
    """Registry lines with null tokens as nulls; nothing dropped or parsed."""
    return _bronze(raw, ASSET_PAYLOAD, None)


def telemetry_bronze(raw: DataFrame) -> DataFrame:
    """Reading lines with null tokens as nulls; nothing dropped or parsed."""
    return _bronze(raw, TELEMETRY_PAYLOAD, "ingested_at")


def events_bronze(raw: DataFrame) -> DataFrame:
    """Event lines with null tokens as nulls; nothing dropped or parsed."""
    return _bronze(raw, EVENT_PAYLOAD, "ingested_at")


def csv_scan(spark: SparkSession, path: str, payload: tuple[str, ...]) -> DataFrame:
    """Read headered CSV files whose columns are ``payload``, all as text.

    Blank fields arrive as null and every other field byte for byte. A quoted
    value can hold line breaks, so each file is read by one task; write large
    feeds as several files. Rows are numbered 1..N in file order as
    ``ingest_seq`` (files by path, then by position), without moving the data to
    one task: each file counts its rows, a prefix sum over the small per-file
    table gives its offset, and a row's number is its file's offset plus its
    position within the file.
    """
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in payload])
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .csv(path)
        .select(
            "*",
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_mono"),
        )
    )
    return number_in_order(df, ["_file", "_block"], "_mono", "ingest_seq").drop(
        "_file", "_block", "_mono")


def land_csv(spark: SparkSession, csv_root: str, landing_root: str) -> None:
    """Land the CSV feeds ``csv_root/<feed name>`` as a landing folder of Parquet tables.

    The order of records in the files becomes the landing order, and the time
    of this call their arrival time.
    """
    for name, payload in (("asset_registry", ASSET_PAYLOAD), ("telemetry_raw", TELEMETRY_PAYLOAD),
                          ("asset_events_raw", EVENT_PAYLOAD)):
        rows = csv_scan(spark, f"{csv_root}/{name}", payload)
        if "ingested_at" in FEED_SCHEMAS[name].names:
            rows = rows.withColumn("ingested_at", F.current_timestamp())
        rows.select(*FEED_SCHEMAS[name].names).write.parquet(f"{landing_root}/{name}.parquet")


def number_in_order(df: DataFrame, split_cols: list[str], pos_col: str, out: str) -> DataFrame:
    """Number rows 1..N by (split columns, position within the split).

    ``pos_col`` must increase within a split (``monotonically_increasing_id``
    does within one task, and a split is read by one task).
    """
    splits = df.groupBy(*split_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min(pos_col).alias("_first"))
    order = [F.col(c) for c in split_cols]
    # One row per input split: a bounded table, so an unpartitioned window is fine.
    offsets = splits.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy(*order).rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)),
    ).select(*split_cols, "_offset", "_first")
    return (
        df.join(offsets, split_cols, "inner")
        .withColumn(out, F.col("_offset") + (F.col(pos_col) - F.col("_first")) + F.lit(1))
        .drop("_offset", "_first")
    )
