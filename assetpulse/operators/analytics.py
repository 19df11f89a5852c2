"""Analytical questions and dashboard lookups over the star tables.

Each question aggregates the fact first and joins the (much smaller) result to
``dim_asset``; Catalyst does not push an aggregate below a join by itself.
Rounded figures are computed exactly (decimal sums, integer quotients) and
rounded half up, so ties round the same way on every engine and partitioning.
"""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assetpulse.functions import rules as R


def _exact_energy(hours: float) -> Column:
    return R.energy_kwh(F.sum(R.exact(F.col("power_consumption"))), hours)


def top_energy_assets(energy: DataFrame, assets: DataFrame, k: int = 10,
                      hours: float = R.HOURS_PER_READING) -> DataFrame:
    """The ``k`` assets with the most energy; ties by ascending asset id."""
    per_asset = energy.groupBy("asset_id").agg(
        F.round(_exact_energy(hours), 2).alias("_kwh"))
    reg = assets.select(F.col("asset_id").alias("_aid"), "asset_name", "asset_type", "site_id")
    joined = per_asset.join(reg, per_asset["asset_id"] == reg["_aid"], "inner")
    # A top-k report: each task keeps its best k, then those are merged.
    return joined.orderBy(F.col("_kwh").desc(), F.col("asset_id").asc()).limit(k).select(
        "asset_id", "asset_name", "asset_type", "site_id",
        F.col("_kwh").cast("double").alias("total_energy_kwh"))


def daily_site_energy(energy: DataFrame, hours: float = R.HOURS_PER_READING) -> DataFrame:
    """Exact power sum and energy per (site as read, date), dates with readings only."""
    g = energy.where(F.col("site_id").isNotNull()).groupBy(
        "site_id", F.to_date("timestamp").alias("date")
    ).agg(F.sum(R.exact(F.col("power_consumption"))).alias("power"))
    return g.withColumn("energy", R.energy_kwh(F.col("power"), hours))


def avg_daily_site_energy(energy: DataFrame, hours: float = R.HOURS_PER_READING) -> DataFrame:
    """Mean of each site's daily energies over days with readings, 2 places."""
    daily = daily_site_energy(energy, hours)
    return daily.groupBy("site_id").agg(
        R.round_half_up_ratio(F.sum("energy"), F.count(F.lit(1))).alias("avg_daily_energy_kwh"))


def frequent_fault_assets(events: DataFrame, assets: DataFrame, as_of: dt.datetime | str,
                          days: int = 30, more_than: int = 10) -> DataFrame:
    """Assets with more than ``more_than`` Fault events since ``as_of - days``."""
    since = F.lit(as_of).cast("timestamp") - F.make_dt_interval(F.lit(days))
    faults = events.where((F.col("event_type") == "Fault") & (F.col("timestamp") >= since))
    counts = faults.groupBy("asset_id").agg(F.count(F.lit(1)).alias("fault_count")).where(
        F.col("fault_count") > more_than)
    reg = assets.select(F.col("asset_id").alias("_aid"), "asset_name", "asset_type")
    return counts.join(reg, counts["asset_id"] == reg["_aid"], "inner").select(
        "asset_id", "asset_name", "asset_type", "fault_count")


def last_reports(telemetry: DataFrame) -> DataFrame:
    """Latest reading time per asset."""
    return telemetry.groupBy("asset_id").agg(F.max("timestamp").alias("last_reported_time"))


def silent_assets(telemetry: DataFrame, assets: DataFrame, hours: int = 24) -> DataFrame:
    """Registered assets that never reported or fell ``hours`` behind the newest reading."""
    last = last_reports(telemetry)
    # The newest reading overall is the newest of the per-asset latest readings, taken
    # from the small per-asset table instead of a second pass over the readings.
    newest = last.agg(F.max("last_reported_time").alias("_m"))
    reg = assets.select("asset_id", "asset_name", "asset_type", "site_id")
    joined = reg.join(last, "asset_id", "left").crossJoin(F.broadcast(newest))
    cutoff = F.col("_m") - F.make_dt_interval(F.lit(0), F.lit(hours))
    silent = F.col("last_reported_time").isNull() | (F.col("last_reported_time") < cutoff)
    return joined.where(silent).select(
        "asset_id", "asset_name", "asset_type", "site_id", "last_reported_time")


def hourly_building_utilization(telemetry: DataFrame) -> DataFrame:
    """Per building and hour: share of all readings in NORMAL mode, as a percentage."""
    g = telemetry.where(F.col("building_id").isNotNull()).groupBy(
        "building_id", F.date_trunc("hour", "timestamp").alias("hour_timestamp")
    ).agg(
        F.count_if(F.col("operating_mode") == "NORMAL").alias("normal_readings"),
        F.count(F.lit(1)).alias("total_readings"),
    )
    return g.select(
        "building_id", "hour_timestamp", "normal_readings", "total_readings",
        R.round_half_up_ratio(F.col("normal_readings") * F.lit(100), F.col("total_readings"))
        .alias("utilization_percentage"),
    ).orderBy("building_id", "hour_timestamp")


def site_energy_spikes(energy: DataFrame, factor: float = 1.5,
                       hours: float = R.HOURS_PER_READING) -> DataFrame:
    """Site days whose energy exceeds ``factor`` times the previous reporting day.

    The window runs over site-days, one row per site and date, never over
    readings.
    """
    daily = daily_site_energy(energy, hours)
    w = Window.partitionBy("site_id").orderBy("date")
    withprev = daily.select("*", F.lag("power").over(w).alias("_pp"),
                            F.lag("energy").over(w).alias("_pe"))
    # Energy is power times a constant, so comparing exact power sums against
    # the factor as a fraction of integers decides without any rounding.
    ratio = Fraction(str(factor))
    rises = F.col("power") * F.lit(ratio.denominator) > F.col("_pp") * F.lit(ratio.numerator)
    spikes = withprev.where((F.col("_pp") > 0) & rises)
    return spikes.select(
        "site_id", F.col("date").alias("detection_date"),
        R.round_half_up(F.col("_pe")).alias("previous_day_energy_kwh"),
        R.round_half_up(F.col("energy")).alias("current_day_energy_kwh"),
        R.round_half_up_ratio((F.col("power") - F.col("_pp")) * F.lit(100), F.col("_pp"))
        .alias("percentage_increase"),
    )


def list_sites(sites: DataFrame) -> DataFrame:
    return sites.select("site_id")


def site_assets(assets: DataFrame, site_id: str) -> DataFrame:
    """Assets registered at one site (exact match)."""
    return assets.where(F.col("site_id") == F.lit(site_id)).select("asset_id", "asset_name")


def asset_daily_history(metrics: DataFrame, asset_id: str) -> DataFrame:
    """One asset's daily energy, temperature and event count, by date."""
    return metrics.where(F.col("asset_id") == F.lit(asset_id)).select(
        "date", "total_energy_kwh", "avg_temperature", "total_faults").orderBy("date")


def asset_kpis(metrics: DataFrame) -> DataFrame:
    """Per asset over its daily history: total energy, mean daily temperature, events."""
    return metrics.groupBy("asset_id").agg(
        R.round_half_up(F.sum(R.exact(F.col("total_energy_kwh")))).alias("total_energy_kwh"),
        F.round(F.avg("avg_temperature"), 2).alias("avg_temperature"),
        F.sum("total_faults").cast("bigint").alias("total_faults"),
    )


def asset_time_series(telemetry: DataFrame, asset_id: str,
                      measures: tuple[str, ...] = ("temperature", "humidity", "pressure",
                                                   "vibration")) -> DataFrame:
    """One asset's readings over time, for trend charts."""
    return telemetry.where(F.col("asset_id") == F.lit(asset_id)).select(
        "timestamp", *measures).orderBy("timestamp")


def daily_active_assets_approx(telemetry: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct reporting assets per (date, site), HyperLogLog++.

    The sketch is merged map-side, so a site with a huge share of readings
    costs one small register array per task, never a set of its ids.
    """
    return telemetry.where(F.col("site_id").isNotNull()).groupBy(
        F.to_date("timestamp").alias("date"), "site_id"
    ).agg(F.greatest(F.approx_count_distinct("asset_id", rsd), F.lit(1)).cast("bigint")
          .alias("active_assets"))


def site_hourly_load_profile(energy: DataFrame, hours: float = R.HOURS_PER_READING) -> DataFrame:
    """Each site's typical day: mean energy per hour of day over the dates with readings.

    Per (site as read, date, hour) the exact energy is summed first; the mean
    is over the dates on which that hour had readings, rounded half up to 2
    places.
    """
    per_hour = energy.where(F.col("site_id").isNotNull()).groupBy(
        "site_id", F.to_date("timestamp").alias("date"),
        F.hour("timestamp").alias("hour_of_day")
    ).agg(_exact_energy(hours).alias("energy"))
    return per_hour.groupBy("site_id", "hour_of_day").agg(
        F.count(F.lit(1)).alias("days"),
        R.round_half_up_ratio(F.sum("energy"), F.count(F.lit(1))).alias("avg_energy_kwh"))


def asset_type_energy_share(energy: DataFrame, assets: DataFrame,
                            hours: float = R.HOURS_PER_READING) -> DataFrame:
    """Energy per site (as read) and registry asset type, with its share of the site total.

    Readings are reduced to one row per (site, asset) before the registry
    join, so a hot asset never reaches the join as many rows.
    """
    per_asset = energy.where(F.col("site_id").isNotNull()).groupBy("site_id", "asset_id").agg(
        F.sum(R.exact(F.col("power_consumption"))).alias("_p"))
    reg = assets.select(F.col("asset_id").alias("_aid"), "asset_type")
    typed = per_asset.join(reg, per_asset["asset_id"] == reg["_aid"], "left")
    per_type = typed.groupBy("site_id", "asset_type").agg(F.sum("_p").alias("_p"))
    site_total = per_type.groupBy(F.col("site_id").alias("_s")).agg(F.sum("_p").alias("_t"))
    joined = per_type.join(site_total, per_type["site_id"] == site_total["_s"])
    return joined.select(
        "site_id", "asset_type",
        R.round_half_up(R.energy_kwh(F.col("_p"), hours)).alias("energy_kwh"),
        R.round_half_up_ratio(F.col("_p") * F.lit(100), F.col("_t")).alias("share_percent"))
