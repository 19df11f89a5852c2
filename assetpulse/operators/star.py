"""Star schema: four dimensions, three facts and their declared constraints."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assetpulse.functions.rules import TIME_FORMAT
from assetpulse.sources.store import stored_once

S, D, L, I, TS = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


# Declared star tables: (column, type, nullable). Keys are listed in
# PRIMARY_KEYS, references in FOREIGN_KEYS; the audit below enforces them.
STAR_SCHEMAS: dict[str, T.StructType] = {
    "dim_site": _schema(("site_id", S, True), ("site_name", S, False)),
    "dim_building": _schema(("building_id", S, True), ("building_name", S, False),
                            ("site_id", S, True)),
    "dim_asset": _schema(("asset_id", S, True), ("asset_name", S, False), ("asset_type", S, True),
                         ("manufacturer", S, True), ("installation_date", S, True),
                         ("site_id", S, True), ("building_id", S, True),
                         ("parent_asset_id", S, True)),
    "dim_time": _schema(("time_id", S, True), ("hour", I, True), ("day", I, True),
                        ("day_of_week", I, True), ("week", I, True), ("month", I, True),
                        ("year", I, True), ("is_weekend", I, True)),
    "fact_telemetry": _schema(("telemetry_id", L, True), ("timestamp", TS, False),
                              ("site_id", S, True), ("building_id", S, True),
                              ("asset_id", S, False), ("sensor_id", S, True),
                              ("temperature", D, True), ("humidity", D, True),
                              ("pressure", D, True), ("vibration", D, True),
                              ("operating_mode", S, True)),
    "fact_energy": _schema(("energy_id", L, True), ("timestamp", TS, False), ("site_id", S, True),
                           ("building_id", S, True), ("asset_id", S, False),
                           ("power_consumption", D, True)),
    "fact_event": _schema(("event_id", S, True), ("timestamp", TS, False), ("asset_id", S, False),
                          ("event_type", S, True), ("severity", S, True), ("message", S, True)),
}

PRIMARY_KEYS = {
    "dim_site": "site_id", "dim_building": "building_id", "dim_asset": "asset_id",
    "dim_time": "time_id", "fact_event": "event_id",
}

# (table, column) -> (referenced table, referenced column)
FOREIGN_KEYS = {
    ("dim_building", "site_id"): ("dim_site", "site_id"),
    ("dim_asset", "site_id"): ("dim_site", "site_id"),
    ("dim_asset", "building_id"): ("dim_building", "building_id"),
    ("dim_asset", "parent_asset_id"): ("dim_asset", "asset_id"),
    ("fact_telemetry", "timestamp"): ("dim_time", "time_id"),
    ("fact_telemetry", "site_id"): ("dim_site", "site_id"),
    ("fact_telemetry", "building_id"): ("dim_building", "building_id"),
    ("fact_telemetry", "asset_id"): ("dim_asset", "asset_id"),
    ("fact_energy", "timestamp"): ("dim_time", "time_id"),
    ("fact_energy", "site_id"): ("dim_site", "site_id"),
    ("fact_energy", "building_id"): ("dim_building", "building_id"),
    ("fact_energy", "asset_id"): ("dim_asset", "asset_id"),
    ("fact_event", "timestamp"): ("dim_time", "time_id"),
    ("fact_event", "asset_id"): ("dim_asset", "asset_id"),
}

STAR_TABLES = tuple(STAR_SCHEMAS)


def dim_site(silver_assets: DataFrame) -> DataFrame:
    """Distinct registry sites; ``SITE_`` becomes ``Site `` in the name."""
    sites = silver_assets.select("site_id").where(F.col("site_id").isNotNull()).distinct()
    return sites.select("site_id", F.replace("site_id", F.lit("SITE_"), F.lit("Site ")).alias(
        "site_name"))


def dim_building(silver_assets: DataFrame) -> DataFrame:
    """Distinct (building, site) pairs with both present."""
    pairs = silver_assets.select("building_id", "site_id").where(
        F.col("building_id").isNotNull() & F.col("site_id").isNotNull()).distinct()
    return pairs.select(
        "building_id",
        F.replace("building_id", F.lit("BLDG_"), F.lit("Building ")).alias("building_name"),
        "site_id")


def dim_asset(silver_assets: DataFrame) -> DataFrame:
    """Every cleaned registry asset, orphans and unknown parents included."""
    return silver_assets.select(*STAR_SCHEMAS["dim_asset"].fieldNames())


def calendar_parts(ts: Column) -> list[Column]:
    """Hour, day, Monday=0 weekday, ISO week, calendar year and weekend flag."""
    dow = F.weekday(ts)
    return [
        F.hour(ts).alias("hour"), F.dayofmonth(ts).alias("day"), dow.alias("day_of_week"),
        F.weekofyear(ts).alias("week"), F.month(ts).alias("month"), F.year(ts).alias("year"),
        F.when(dow >= 5, F.lit(1)).otherwise(F.lit(0)).alias("is_weekend"),
    ]


def dim_time(silver_telemetry: DataFrame, silver_events: DataFrame) -> DataFrame:
    """One row per second seen in cleaned readings or events."""
    seconds = silver_telemetry.select("timestamp").union(
        silver_events.select("timestamp")).distinct()
    return seconds.select(
        F.date_format("timestamp", TIME_FORMAT).alias("time_id"),
        *[c.cast("int") for c in calendar_parts(F.col("timestamp"))],
    )


def number_rows(df: DataFrame, order_col: str, out: str, rows_per_bucket: int = 1 << 16,
                max_buckets: int = 1 << 20, stored: bool = False) -> DataFrame:
    """Number rows 1..N by a unique ``order_col``, the same on every run.

    A global ``row_number`` would move every row into one task. Instead the
    order range is cut into value buckets: each bucket's rows are counted, a
    prefix sum over the per-bucket counts gives each bucket's offset, and rows
    are ranked inside their bucket only. The bucket width is at least
    ``rows_per_bucket`` and wide enough that there are at most ``max_buckets``
    buckets, so the offsets table broadcast back has a proven bound; because
    ``order_col`` is unique, a bucket of width ``w`` holds at most ``w`` rows.

    The input is read three times (bounds, bucket counts, rows), so unless it
    is ``stored`` already it is stored once below the shared checkpoint folder
    instead of being recomputed from its sources for each read.
    """
    if not stored:
        df = stored_once(df, "numbered")
    span = F.col("_hi") - F.col("_lo") + F.lit(1)
    bounds = df.agg(F.min(order_col).alias("_lo"), F.max(order_col).alias("_hi")).select(
        "_lo", F.greatest(F.lit(rows_per_bucket).cast("long"),
                          F.ceil(span / F.lit(max_buckets)).cast("long")).alias("_w"))
    keyed = df.crossJoin(F.broadcast(bounds)).withColumn(
        "_b", F.floor((F.col(order_col) - F.col("_lo")) / F.col("_w")).cast("long")
    ).drop("_lo", "_w")
    counts = keyed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    # At most max_buckets rows: a single-task prefix sum over it is bounded.
    offsets = counts.select(
        "_b",
        F.coalesce(F.sum("_n").over(
            Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    within = F.row_number().over(Window.partitionBy("_b").orderBy(order_col))
    return (
        keyed.join(F.broadcast(offsets), "_b")
        .withColumn(out, (F.col("_off") + within).cast("long"))
        .drop("_b", "_off")
    )


def fact_telemetry(silver_telemetry: DataFrame, stored: bool = False) -> DataFrame:
    """Every cleaned reading without its power, numbered by landing order."""
    numbered = number_rows(silver_telemetry, "ingest_seq", "telemetry_id", stored=stored)
    return numbered.select(*STAR_SCHEMAS["fact_telemetry"].fieldNames())


def fact_energy(silver_telemetry: DataFrame, stored: bool = False) -> DataFrame:
    """Time, location, asset and power of every cleaned reading, numbered alike."""
    numbered = number_rows(silver_telemetry, "ingest_seq", "energy_id", stored=stored)
    return numbered.select(*STAR_SCHEMAS["fact_energy"].fieldNames())


def fact_event(silver_events: DataFrame) -> DataFrame:
    """Every cleaned event; an id landed twice with two payloads gives two rows."""
    return silver_events.select(*STAR_SCHEMAS["fact_event"].fieldNames())


def _key_text(table: str, col: str) -> Column:
    c = F.col(col)
    if isinstance(STAR_SCHEMAS[table][col].dataType, T.TimestampType):
        return F.date_format(c, TIME_FORMAT)
    return c


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rule, violations) for every declared rule, zero included.

    ``pk:KEY``: rows minus distinct keys. ``not_null:COLUMN``: null rows.
    ``fk:COLUMN``: rows whose non-null value is absent from the referenced key.
    Row order plays no part, so a child listed before its parent is fine.
    """
    parts: list[DataFrame] = []
    for table, schema in STAR_SCHEMAS.items():
        df = tables[table]
        aggs = [F.count(F.lit(1)).alias("_rows")]
        rules: list[tuple[str, Column]] = []
        pk = PRIMARY_KEYS.get(table)
        if pk:
            aggs.append(F.count_distinct(F.col(pk)).alias("_dk"))
            aggs.append(F.count_if(F.col(pk).isNull()).alias("_nk"))
        for f in schema.fields:
            if not f.nullable:
                aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"nn_{f.name}"))
                rules.append((f"not_null:{f.name}", F.col(f"nn_{f.name}")))
        row = df.agg(*aggs)
        if pk:
            # Distinct count skips null; a null key is one more distinct value.
            distinct_keys = F.col("_dk") + F.when(F.col("_nk") > 0, 1).otherwise(0)
            rules.insert(0, (f"pk:{pk}", F.col("_rows") - distinct_keys))
        parts.append(row.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("rule"),
                     v.cast("bigint").alias("violations")) for name, v in rules
        ])).alias("_r")).select("_r.*"))
    for (table, col), (ref_table, ref_col) in FOREIGN_KEYS.items():
        # Counted by value first: facts repeat few values, so next to nothing is left to join.
        child = tables[table].where(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("_times")).select(
            _key_text(table, col).alias("_v"), "_times")
        parent = tables[ref_table].select(F.col(ref_col).alias("_p")).where(
            F.col("_p").isNotNull()).distinct()
        missing = child.join(parent, child["_v"] == parent["_p"], "left_anti")
        parts.append(missing.agg(F.coalesce(F.sum("_times"), F.lit(0)).cast("bigint").alias("violations")).select(
            F.lit(table).alias("table_name"), F.lit(f"fk:{col}").alias("rule"), "violations"))
    return reduce(DataFrame.unionByName, parts)
