"""Gold: hourly and daily aggregates over the cleaned readings and events.

Every aggregate drops rows with a null grouping key, filtering on its own keys
only. Energy is the sum of power times a fixed 0.25 h per reading, summed as
exact decimals so the result does not depend on how rows are partitioned.
Readings are grouped by the location written on the reading; events take the
registry's site and building.

Fact rows are always aggregated before any join, so a hot asset's rows are
combined map-side and joins only ever see one row per group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assetpulse.functions import rules as R

LOCATION = ("site_id", "building_id", "asset_id")


def _energy_sum(hours: float) -> Column:
    """Exact energy of the group's readings, as double."""
    return R.energy_kwh(F.sum(R.exact(F.col("power_consumption"))), hours).cast("double")


def _located(df: DataFrame, keys: tuple[str, ...] = LOCATION) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def hourly_energy(telemetry: DataFrame, hours: float = R.HOURS_PER_READING) -> DataFrame:
    """Per hour and reporting location: mean power and energy."""
    return _located(telemetry).groupBy(
        F.date_trunc("hour", "timestamp").alias("timestamp"), *LOCATION
    ).agg(
        (F.sum(R.exact(F.col("power_consumption"))).cast("double")
         / F.count("power_consumption")).alias("avg_power"),
        _energy_sum(hours).alias("energy_kwh"),
    )


def daily_asset_utilization(telemetry: DataFrame) -> DataFrame:
    """Per day and reporting location: share of readings in NORMAL mode (0..1)."""
    g = _located(telemetry).groupBy(F.to_date("timestamp").alias("date"), *LOCATION).agg(
        F.count("operating_mode").alias("total_readings"),
        F.count_if(F.col("operating_mode") == "NORMAL").alias("normal_readings"),
    )
    return g.withColumn("utilization_rate", F.try_divide(
        F.col("normal_readings").cast("double"), F.col("total_readings").cast("double")))


def daily_environment(telemetry: DataFrame) -> DataFrame:
    """Per day and reporting location: mean of each environmental measure."""
    return _located(telemetry).groupBy(F.to_date("timestamp").alias("date"), *LOCATION).agg(
        *[F.avg(m).alias(f"avg_{m}") for m in
          ("temperature", "humidity", "pressure", "vibration")])


def daily_fault_stats(events: DataFrame) -> DataFrame:
    """Per day and asset: events by type and high-severity events (case-sensitive)."""
    return events.where(F.col("asset_id").isNotNull()).groupBy(
        F.to_date("timestamp").alias("date"), "asset_id"
    ).agg(
        F.count("asset_id").alias("total_events"),
        F.count_if(F.col("event_type") == "Alarm").alias("num_alarms"),
        F.count_if(F.col("event_type") == "Warning").alias("num_warnings"),
        F.count_if(F.col("event_type") == "Fault").alias("num_faults"),
        F.count_if(F.col("severity") == "High").alias("num_high_severity"),
    )


def events_with_assets(events: DataFrame, assets: DataFrame) -> DataFrame:
    """Every cleaned event with the registry attributes of its asset."""
    reg = assets.select(
        F.col("asset_id").alias("_aid"), "asset_name", "asset_type", "manufacturer",
        "installation_date", "site_id", "building_id", "parent_asset_id")
    joined = events.join(reg, events["asset_id"] == reg["_aid"], "left")
    return joined.drop("_aid")


def _reading_side(telemetry: DataFrame, key: str, hours: float) -> DataFrame:
    return telemetry.where(F.col(key).isNotNull()).groupBy(
        F.to_date("timestamp").alias("date"), key
    ).agg(
        F.sum(R.exact(F.col("power_consumption"))).alias("_p"),
        F.sum(R.exact(F.col("temperature"))).alias("_t"),
        F.count("temperature").alias("_tn"),
    ).select(
        "date", key, R.energy_kwh(F.col("_p"), hours).cast("double").alias("total_energy_kwh"),
        (F.col("_t").cast("double") / F.col("_tn")).alias("avg_temperature"),
    )


def _event_counts_by_asset(events: DataFrame) -> DataFrame:
    """Events per (date, asset): the fact side reduced before any join."""
    return events.groupBy(F.to_date("timestamp").alias("date"), "asset_id").agg(
        F.count(F.lit(1)).alias("total_faults"))


def _event_side(events: DataFrame, assets: DataFrame, key: str) -> DataFrame:
    per_asset = _event_counts_by_asset(events)
    if key == "asset_id":
        return per_asset.where(F.col("asset_id").isNotNull())
    reg = assets.select(F.col("asset_id").alias("_aid"), key)
    located = per_asset.join(reg, per_asset["asset_id"] == reg["_aid"], "inner")
    return located.where(F.col(key).isNotNull()).groupBy("date", key).agg(
        F.sum("total_faults").cast("bigint").alias("total_faults"))


def _combine(readings: DataFrame, events: DataFrame, key: str) -> DataFrame:
    both = readings.join(events, ["date", key], "full")
    return both.select(
        "date", key,
        F.coalesce(F.col("total_energy_kwh"), F.lit(0.0)).alias("total_energy_kwh"),
        F.coalesce(F.col("avg_temperature"), F.lit(0.0)).alias("avg_temperature"),
        F.coalesce(F.col("total_faults"), F.lit(0)).cast("bigint").alias("total_faults"),
    )


def site_daily_metrics(telemetry: DataFrame, events: DataFrame, assets: DataFrame,
                       hours: float = R.HOURS_PER_READING) -> DataFrame:
    """Per day and site: energy and mean temperature of readings, count of events."""
    return _combine(_reading_side(telemetry, "site_id", hours),
                    _event_side(events, assets, "site_id"), "site_id")


def building_daily_metrics(telemetry: DataFrame, events: DataFrame, assets: DataFrame,
                           hours: float = R.HOURS_PER_READING) -> DataFrame:
    """Per day and building: as site_daily_metrics."""
    return _combine(_reading_side(telemetry, "building_id", hours),
                    _event_side(events, assets, "building_id"), "building_id")


def as_figures(tables: dict[str, DataFrame]) -> DataFrame:
    """Aggregates of different shapes as one table with a row per figure.

    ``period`` is the hour, or midnight of the date; keys that an aggregate
    lacks are null.
    """
    parts = []
    for name, df in tables.items():
        period = "timestamp" if "timestamp" in df.columns else "date"
        measures = [c for c in df.columns if c not in (period, *LOCATION)]
        keys = [(F.col(k) if k in df.columns else F.lit(None).cast("string")).alias(k) for k in LOCATION]
        parts.append(df.select(
            F.lit(name).alias("table_name"), F.col(period).cast("timestamp").alias("period"), *keys,
            F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                               for m in measures]))))
    return reduce(DataFrame.unionByName, parts)


def asset_daily_metrics(telemetry: DataFrame, events: DataFrame,
                        hours: float = R.HOURS_PER_READING) -> DataFrame:
    """Per day and asset: energy, mean temperature and count of events."""
    return _combine(_reading_side(telemetry, "asset_id", hours),
                    _event_side(events, None, "asset_id"), "asset_id")
