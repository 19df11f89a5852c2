"""Silver: the cleaned registry, readings and events.

Deduplication never ranks rows inside a window. Equal rows share their whole
payload, so the payload *is* the grouping key and the first row's values are
known from the key alone: ``groupBy(payload).agg(min(ingest_seq))`` yields the
surviving rows directly. The aggregate combines map-side, so even a group of
copies holding a large share of the feed collapses before the shuffle.

The keep rules (registered asset, valid time, measures in range) depend only
on the payload, so they are applied before the shuffle, where they shrink it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assetpulse.functions import rules as R
from assetpulse.sources.feeds import ASSET_PAYLOAD, EVENT_PAYLOAD, TELEMETRY_PAYLOAD

ASSET_NULLABLE_REFS = ("site_id", "building_id", "parent_asset_id")
#: As many registered ids are handed to every executor, in some 250 MB; more are shuffled with the readings.
HELD_IDS = 2_000_000


def registered_ids(assets_bronze: DataFrame) -> DataFrame:
    """Distinct registered asset ids, exactly as landed.

    Up to ``HELD_IDS`` of them are broadcast wherever they are joined. Readings
    then stay where they are, and those of an asset that sends a large share of
    all do not meet in one task.
    """
    ids = assets_bronze.select("asset_id").where(F.col("asset_id").isNotNull()).distinct()
    return F.broadcast(ids) if ids.count() <= HELD_IDS else ids


def keep_registered(df: DataFrame, ids: DataFrame, col: str = "asset_id") -> DataFrame:
    """Rows whose ``col`` equals a registered id exactly (no trimming, case counts).

    A semi join: :func:`registered_ids` are broadcast. Where they are too many
    for that, both sides shuffle by id and the rows of a hot id meet in one task.
    """
    r = ids.select(F.col("asset_id").alias("_rid"))
    return df.join(r, df[col] == r["_rid"], "left_semi")


def blank_to_null(df: DataFrame, cols: tuple[str, ...] = ASSET_NULLABLE_REFS) -> DataFrame:
    """Empty ids become null (the bronze null tokens already are)."""
    return df.select(*[
        F.nullif(F.col(c), F.lit("")).alias(c) if c in cols else F.col(c) for c in df.columns
    ])


def silver_assets(assets_bronze: DataFrame) -> DataFrame:
    """One row per asset id: the values of its lowest ``ingest_seq`` line."""
    rest = [c for c in ASSET_PAYLOAD if c != "asset_id"]
    first = assets_bronze.groupBy("asset_id").agg(
        F.min_by(F.struct(*rest), F.col("ingest_seq")).alias("_first"))
    return blank_to_null(first.select("asset_id", *[F.col(f"_first.{c}").alias(c) for c in rest]))


def telemetry_compare_columns() -> list[Column]:
    """The columns two readings must share to be equal.

    Measures compare by value when they read as numbers, else by exact text;
    every other payload column by exact text. Null equals null in grouping.
    """
    cols: list[Column] = [F.col(c) for c in ("timestamp", "site_id", "building_id",
                                               "asset_id", "sensor_id")]
    for m in R.MEASURES:
        # Adding 0.0 turns -0.0 into 0.0, so equal numbers also print alike.
        cols.append((R.number_value(m) + F.lit(0.0)).alias(f"{m}__num"))
        cols.append(R.non_number_text(m).alias(f"{m}__txt"))
    cols.append(F.col("operating_mode"))
    return cols


def telemetry_compare_key(tb: DataFrame) -> Column:
    """One struct holding the comparison columns, usable as a join key."""
    return F.struct(*telemetry_compare_columns())


def event_compare_key() -> Column:
    return F.struct(*[F.col(c) for c in EVENT_PAYLOAD])


def compare_text(key: Column) -> Column:
    """A comparison key as one text: equal keys give equal texts and unequal ones differ.

    Fields are named, so a null (omitted) field cannot be confused with
    another; grouping and sorting on one string is much cheaper than on a
    wide struct, which matters for keys kept as streaming state.
    """
    return F.to_json(key)


def compare_digest(key: Column) -> Column:
    """16 bytes that stand for a comparison key where rows are only counted or matched."""
    return F.unhex(F.md5(compare_text(key)))


def parse_readings(tb: DataFrame) -> DataFrame:
    """Telemetry bronze with parsed time and measure values alongside the text."""
    return R.computed_once(tb, [
        R.parse_time("timestamp").alias("_ts"),
        *[R.number_value(m).alias(f"_{m}") for m in R.MEASURES],
    ])


def readings_passing(parsed: DataFrame) -> Column:
    """Valid time and temperature and power within range (null fails)."""
    return (
        F.col("_ts").isNotNull()
        & F.coalesce(R.in_range(F.col("_temperature"), R.TEMPERATURE_RANGE), F.lit(False))
        & F.coalesce(R.in_range(F.col("_power_consumption"), R.POWER_RANGE), F.lit(False))
    )


def silver_telemetry(telemetry_bronze: DataFrame, ids: DataFrame) -> DataFrame:
    """Cleaned readings, one per surviving landed row, measures typed.

    Dropped: repeats of an earlier equal row, unregistered asset ids (exact),
    invalid times, and temperature or power that is missing, not a number or
    out of range. Late readings and two different readings of one asset and
    instant stay.
    """
    parsed = parse_readings(telemetry_bronze)
    kept = keep_registered(parsed.where(readings_passing(parsed)), ids)
    # Temperature and power are numbers here, so their value alone is their key.
    group = [
        F.col("_ts").alias("timestamp"), "site_id", "building_id", "asset_id", "sensor_id",
        F.col("_temperature").alias("temperature"),
        F.col("_humidity").alias("humidity"), R.non_number_text("humidity").alias("_h_txt"),
        F.col("_pressure").alias("pressure"), R.non_number_text("pressure").alias("_p_txt"),
        F.col("_vibration").alias("vibration"), R.non_number_text("vibration").alias("_v_txt"),
        F.col("_power_consumption").alias("power_consumption"),
        "operating_mode",
    ]
    firsts = kept.groupBy(*group).agg(F.min("ingest_seq").alias("ingest_seq"))
    return firsts.select(
        "ingest_seq", "timestamp", "site_id", "building_id", "asset_id", "sensor_id",
        "temperature", "humidity", "pressure", "vibration", "power_consumption",
        "operating_mode",
    )


def reading_groups(telemetry_bronze: DataFrame) -> DataFrame:
    """One row per group of equal landed readings: its comparison columns,
    ``first_seq`` (lowest ``ingest_seq``) and ``copies``.

    A single map-side combined aggregate over the feed that serves both the
    audit's duplicate count and silver (:func:`silver_from_groups`), so a
    warehouse build parses and shuffles the readings once for the two.
    """
    return telemetry_bronze.groupBy(*telemetry_compare_columns()).agg(
        F.min("ingest_seq").alias("first_seq"), F.count(F.lit(1)).alias("copies"))


def silver_from_groups(groups: DataFrame, ids: DataFrame) -> DataFrame:
    """``silver_telemetry`` from stored :func:`reading_groups`.

    Every keep rule depends only on the payload, which a group's columns are,
    so filtering the groups and keeping each one's first row gives exactly
    the rows ``silver_telemetry`` keeps.
    """
    parsed = R.computed_once(groups, [R.parse_time("timestamp").alias("_ts")])
    passing = (
        F.col("_ts").isNotNull()
        & F.coalesce(R.in_range(F.col("temperature__num"), R.TEMPERATURE_RANGE), F.lit(False))
        & F.coalesce(R.in_range(F.col("power_consumption__num"), R.POWER_RANGE), F.lit(False))
    )
    kept = keep_registered(parsed.where(passing), ids)
    return kept.select(
        F.col("first_seq").alias("ingest_seq"), F.col("_ts").alias("timestamp"), "site_id",
        "building_id", "asset_id", "sensor_id",
        *[F.col(f"{m}__num").alias(m) for m in R.MEASURES], "operating_mode")


def silver_events(events_bronze: DataFrame, ids: DataFrame) -> DataFrame:
    """Cleaned events: exact repeats, unregistered assets and bad times dropped."""
    parsed = events_bronze.withColumn("_ts", R.parse_time("timestamp"))
    kept = keep_registered(parsed.where(F.col("_ts").isNotNull()), ids)
    firsts = kept.groupBy(*EVENT_PAYLOAD, "_ts").agg(F.min("ingest_seq").alias("ingest_seq"))
    return firsts.select(
        "ingest_seq", "event_id", F.col("_ts").alias("timestamp"), "asset_id",
        "event_type", "severity", "message",
    )


def event_groups(events_bronze: DataFrame) -> DataFrame:
    """One row per group of equal landed events: the payload, ``first_seq`` and ``copies``."""
    return events_bronze.groupBy(*EVENT_PAYLOAD).agg(
        F.min("ingest_seq").alias("first_seq"), F.count(F.lit(1)).alias("copies"))


def silver_events_from_groups(groups: DataFrame, ids: DataFrame) -> DataFrame:
    """``silver_events`` from stored :func:`event_groups`."""
    parsed = groups.withColumn("_ts", R.parse_time("timestamp"))
    return keep_registered(parsed.where(F.col("_ts").isNotNull()), ids).select(
        F.col("first_seq").alias("ingest_seq"), "event_id", F.col("_ts").alias("timestamp"), "asset_id",
        "event_type", "severity", "message")


def before_range_rule(telemetry_bronze: DataFrame, ids: DataFrame, together: dict[str, Column] | None = None) -> DataFrame:
    """Readings that survive every rule but the range rule: comparison columns, ``_ts``, ``ingest_seq``.

    Columns named in ``together`` are added. Readings that agree in them are
    brought together first, so work by these columns needs no other shuffle.
    """
    parsed = parse_readings(telemetry_bronze).where(F.col("_ts").isNotNull())
    kept = keep_registered(parsed, ids)
    if together:
        kept = kept.withColumns(together).repartition(*together)
    return kept.groupBy(*telemetry_compare_columns(), "_ts", *(c for c in together or () if c not in TELEMETRY_PAYLOAD)).agg(
        F.min("ingest_seq").alias("ingest_seq"))


def fill_missing_readings(telemetry_bronze: DataFrame, ids: DataFrame) -> DataFrame:
    """Cleaned readings whose gaps were filled before the range rule could drop them.

    A missing measure takes the value of the same sensor's nearest earlier
    reading that landed a number for it (in range, for temperature and power).
    ``filled`` names the measures so filled. A sensor's readings are searched
    day by day, with each day's last values carried to the later ones, so a
    sensor with very many readings is shared out among tasks.
    """
    ranges = {"temperature": R.TEMPERATURE_RANGE, "power_consumption": R.POWER_RANGE}
    # As text that is never null, the sensor can be joined by plain equality.
    rows = before_range_rule(telemetry_bronze, ids, {
        "asset_id": F.col("asset_id"), "_sensor": F.coalesce(F.concat(F.lit("s"), "sensor_id"), F.lit("")),
        "_day": F.to_date("_ts")})
    keys = ["asset_id", "_sensor", "_day"]

    def usable(m: str) -> Column:
        value = F.col(f"{m}__num")
        return F.when(R.in_range(value, ranges[m]), value) if m in ranges else value

    at = F.struct("_ts", "ingest_seq")
    ends = rows.groupBy(*keys).agg(*[
        F.max_by(usable(m), F.when(usable(m).isNotNull(), at)).alias(f"_{m}_end") for m in R.MEASURES])
    days = Window.partitionBy("asset_id", "_sensor").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*keys, *[
        F.last(f"_{m}_end", ignorenulls=True).over(days).alias(f"_{m}_carried") for m in R.MEASURES])
    earlier = Window.partitionBy(*keys).orderBy("_ts", "ingest_seq").rowsBetween(Window.unboundedPreceding, -1)
    found = rows.select("*", *[
        F.last(usable(m), ignorenulls=True).over(earlier).alias(f"_{m}_today") for m in R.MEASURES])
    joined = found.join(carried, keys)
    values = {m: F.coalesce(f"{m}__num", f"_{m}_today", f"_{m}_carried") for m in R.MEASURES}
    filled = F.array_compact(F.array(*[
        F.when(F.col(f"{m}__num").isNull() & values[m].isNotNull(), F.lit(m)) for m in R.MEASURES]))
    return joined.select(
        "ingest_seq", F.col("_ts").alias("timestamp"), "site_id", "building_id", "asset_id", "sensor_id",
        *[values[m].alias(m) for m in R.MEASURES], "operating_mode", filled.alias("filled"),
    ).where(R.in_range(F.col("temperature"), R.TEMPERATURE_RANGE)
            & R.in_range(F.col("power_consumption"), R.POWER_RANGE))


def missing_reading_flags(telemetry_bronze: DataFrame, ids: DataFrame) -> DataFrame:
    """Per reading that survives every rule but the range rule: which values are missing.

    A measure is missing when null or not a number; the mode when null. This
    is the opt-in step that lets a pipeline fill or flag gaps before the range
    filter drops the row.
    """
    return before_range_rule(telemetry_bronze, ids).select(
        "ingest_seq",
        *[F.col(f"{m}__num").isNull().alias(f"missing_{short}") for m, short in (
            ("temperature", "temperature"), ("humidity", "humidity"),
            ("pressure", "pressure"), ("vibration", "vibration"),
            ("power_consumption", "power"))],
        F.col("operating_mode").isNull().alias("missing_mode"),
    )


def fill_missing(silver_like: DataFrame, fills: dict[str, float]) -> DataFrame:
    """Replace null measures by fixed values, flagging each filled value."""
    out = silver_like
    for col, value in fills.items():
        out = out.withColumn(f"{col}_filled", F.col(col).isNull()).withColumn(
            col, F.coalesce(F.col(col), F.lit(float(value))))
    return out
