"""Runnable jobs: each takes a session and a landing folder and returns a DataFrame.

The landing folder holds the raw feeds as ``asset_registry``,
``telemetry_raw``, ``asset_events_raw`` and ``telemetry_json`` Parquet
tables. Jobs that store tables write below the session's shared checkpoint
folder (see :mod:`assetpulse.session`) and return what they stored, read back.
Parameters default to the values the operations dashboard uses.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetpulse.operators import analytics, audit, cleaning, gold, hierarchy, quarantine, reliability, star
from assetpulse.plans import file_loads, warehouse, weekly_loads
from assetpulse.plans.landing import Landing, gold_from
from assetpulse.session import configure, new_work_dir
from assetpulse.sources import json_feed, store
from assetpulse.sources.feeds import read_feed
from assetpulse.sources.reading_files import FILE_SCHEMA, read_files
from assetpulse.streaming import jobs as streams
from assetpulse.streaming.incremental import read_or_empty

AS_OF = "2025-03-31 00:00:00"
SITE = "SITE_NW1"
ASSET = "ASSET_00000001"


def _landing(spark: SparkSession, root: str) -> Landing:
    return Landing(configure(spark), root)


# Bronze and sources

def assets_bronze(spark: SparkSession, root: str) -> DataFrame:
    return _landing(spark, root).assets_bronze


def telemetry_bronze(spark: SparkSession, root: str) -> DataFrame:
    return _landing(spark, root).telemetry_bronze


def events_bronze(spark: SparkSession, root: str) -> DataFrame:
    return _landing(spark, root).events_bronze


def json_telemetry_scan(spark: SparkSession, root: str) -> DataFrame:
    return json_feed.json_telemetry_scan(read_feed(configure(spark), root, "telemetry_json"))


def schema_check(spark: SparkSession, root: str) -> DataFrame:
    return json_feed.schema_check(read_feed(configure(spark), root, "telemetry_json"))


# Audit

def feed_row_counts(spark: SparkSession, root: str) -> DataFrame:
    w = _landing(spark, root)
    return audit.feed_row_counts(w.assets_bronze, w.telemetry_bronze, w.events_bronze)


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    w = _landing(spark, root)
    return audit.null_profile(w.assets_bronze, w.telemetry_bronze, w.events_bronze)


def duplicate_asset_rows(spark: SparkSession, root: str) -> DataFrame:
    return audit.duplicate_asset_rows(_landing(spark, root).assets_bronze)


def duplicate_telemetry_rows(spark: SparkSession, root: str) -> DataFrame:
    return audit.duplicate_telemetry_rows(_landing(spark, root).telemetry_bronze)


def duplicate_event_rows(spark: SparkSession, root: str) -> DataFrame:
    return audit.duplicate_event_rows(_landing(spark, root).events_bronze)


def unknown_asset_rows(spark: SparkSession, root: str) -> DataFrame:
    w = _landing(spark, root)
    return audit.unknown_asset_rows(w.telemetry_bronze, w.events_bronze, w.registered_ids)


def unknown_asset_ids(spark: SparkSession, root: str) -> DataFrame:
    w = _landing(spark, root)
    return audit.unknown_asset_ids(w.telemetry_bronze, w.registered_ids)


def invalid_timestamp_rows(spark: SparkSession, root: str) -> DataFrame:
    w = _landing(spark, root)
    return audit.invalid_timestamp_rows(w.telemetry_bronze, w.events_bronze)


def temperature_outliers(spark: SparkSession, root: str) -> DataFrame:
    return audit.temperature_outliers(_landing(spark, root).telemetry_bronze)


def power_outliers(spark: SparkSession, root: str) -> DataFrame:
    return audit.power_outliers(_landing(spark, root).telemetry_bronze)


def late_telemetry_rows(spark: SparkSession, root: str) -> DataFrame:
    return audit.late_telemetry_rows(_landing(spark, root).telemetry_bronze)


def outlier_samples(spark: SparkSession, root: str) -> DataFrame:
    return audit.outlier_samples(_landing(spark, root).telemetry_bronze)


def quality_audit(spark: SparkSession, root: str) -> DataFrame:
    """The audit figures; the JSON report is written to a fresh work folder."""
    out = new_work_dir(spark, "quality-report")
    return warehouse.write_quality_report(_landing(spark, root), out, AS_OF)


def dq_headline(spark: SparkSession, root: str) -> DataFrame:
    w = _landing(spark, root)
    return audit.dq_headline(audit.quality_audit(
        w.assets_bronze, w.telemetry_bronze, w.events_bronze, w.registered_ids))


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    return star.constraint_violations(_landing(spark, root).star_tables_once())


def quarantine_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rows with reasons; full landed rows are stored per feed."""
    w = _landing(spark, root)
    out = new_work_dir(spark, "quarantine")
    store.write_table(quarantine.telemetry_rejects(w.telemetry_bronze, w.registered_ids),
                      f"{out}/telemetry")
    store.write_table(quarantine.event_rejects(w.events_bronze, w.registered_ids),
                      f"{out}/events")
    s = spark.read
    t = s.parquet(f"{out}/telemetry").selectExpr("'telemetry' AS feed", "ingest_seq", "reasons")
    e = s.parquet(f"{out}/events").selectExpr("'events' AS feed", "ingest_seq", "reasons")
    return t.unionByName(e)


def schema_mismatch_divert(spark: SparkSession, root: str) -> DataFrame:
    """Judge every landed batch; store diverted batches' records apart from the loaded ones.

    A batch is a reading file, or what a gateway sent, or the text readings that landed, in one hour.
    Returns one verdict per batch (feed, source, batch_hour, records,
    mismatched_records, mismatch_share, diverted).
    """
    w = _landing(spark, root)
    out = new_work_dir(spark, "divert")
    landed = {
        "json": quarantine.json_records_by_batch(read_feed(spark, root, "telemetry_json")),
        "telemetry": quarantine.text_records_by_batch(w.telemetry_bronze),
        "files": quarantine.file_records_by_batch(read_or_empty(spark, f"{root}/telemetry_files.parquet", FILE_SCHEMA)),
    }
    keys = list(quarantine.BATCH_KEYS) + ["mismatch"]
    verdicts = quarantine.batch_verdicts(
        reduce(DataFrame.unionByName, [rows.select(*keys) for rows in landed.values()]))
    store.write_table(verdicts, f"{out}/verdicts")
    stored = spark.read.parquet(f"{out}/verdicts")
    for name, rows in landed.items():
        judged = quarantine.with_verdict(rows, stored)
        store.write_table(judged.where("diverted"), f"{out}/diverted_{name}")
        store.write_table(judged.where("NOT diverted"), f"{out}/accepted_{name}")
    return stored


def missing_reading_flags(spark: SparkSession, root: str) -> DataFrame:
    w = _landing(spark, root)
    return cleaning.missing_reading_flags(w.telemetry_bronze, w.registered_ids)


def fill_missing_readings(spark: SparkSession, root: str) -> DataFrame:
    w = _landing(spark, root)
    return cleaning.fill_missing_readings(w.telemetry_bronze, w.registered_ids)


# Silver

def silver_assets(spark: SparkSession, root: str) -> DataFrame:
    return _landing(spark, root).silver_assets


def silver_telemetry(spark: SparkSession, root: str) -> DataFrame:
    return _landing(spark, root).silver_telemetry


def silver_events(spark: SparkSession, root: str) -> DataFrame:
    return _landing(spark, root).silver_events


# Star

def dim_site(spark: SparkSession, root: str) -> DataFrame:
    return _landing(spark, root).dim_site


def dim_building(spark: SparkSession, root: str) -> DataFrame:
    return _landing(spark, root).dim_building


def dim_asset(spark: SparkSession, root: str) -> DataFrame:
    return _landing(spark, root).dim_asset


def dim_time(spark: SparkSession, root: str) -> DataFrame:
    return _landing(spark, root).dim_time


def fact_telemetry(spark: SparkSession, root: str) -> DataFrame:
    return _landing(spark, root).fact_telemetry


def fact_energy(spark: SparkSession, root: str) -> DataFrame:
    return _landing(spark, root).fact_energy


def fact_event(spark: SparkSession, root: str) -> DataFrame:
    return _landing(spark, root).fact_event


def partitioned_fact_write(spark: SparkSession, root: str) -> DataFrame:
    """Store both facts by day and site; report the rows of each written partition."""
    w = _landing(spark, root)
    out = new_work_dir(spark, "facts")
    tables = w.star_tables_once()
    parts = []
    for name in ("fact_telemetry", "fact_energy"):
        store.partitioned_write(tables[name], f"{out}/{name}")
        # Declared types: read by inference, a site named 007 would become 7.
        schema = tables[name].withColumn("date", F.to_date("timestamp")).schema
        parts.append(read_or_empty(spark, f"{out}/{name}", schema).groupBy("date", "site_id").count()
                     .selectExpr(f"'{name}' AS table_name", "date", "site_id",
                                 "count AS rows"))
    return parts[0].unionByName(parts[1])


# Gold

def _gold(w: Landing, name: str) -> DataFrame:
    return gold_from(w.silver_telemetry, w.silver_events, w.silver_assets)[name]


def hourly_energy(spark: SparkSession, root: str) -> DataFrame:
    return _gold(_landing(spark, root), "hourly_energy")


def daily_asset_utilization(spark: SparkSession, root: str) -> DataFrame:
    return _gold(_landing(spark, root), "daily_asset_utilization")


def daily_environment(spark: SparkSession, root: str) -> DataFrame:
    return _gold(_landing(spark, root), "daily_environment")


def daily_fault_stats(spark: SparkSession, root: str) -> DataFrame:
    return _gold(_landing(spark, root), "daily_fault_stats")


def events_with_assets(spark: SparkSession, root: str) -> DataFrame:
    return _landing(spark, root).events_with_assets


def site_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    return _gold(_landing(spark, root), "site_daily_metrics")


def building_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    return _gold(_landing(spark, root), "building_daily_metrics")


def asset_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    return _landing(spark, root).asset_daily_metrics


# Questions and dashboard lookups

def top_energy_assets(spark: SparkSession, root: str) -> DataFrame:
    w = _landing(spark, root)
    return analytics.top_energy_assets(w.energy_readings, w.dim_asset)


def avg_daily_site_energy(spark: SparkSession, root: str) -> DataFrame:
    return analytics.avg_daily_site_energy(_landing(spark, root).energy_readings)


def frequent_fault_assets(spark: SparkSession, root: str) -> DataFrame:
    w = _landing(spark, root)
    return analytics.frequent_fault_assets(w.fact_event, w.dim_asset, AS_OF)


def silent_assets(spark: SparkSession, root: str) -> DataFrame:
    w = _landing(spark, root)
    return analytics.silent_assets(w.silver_telemetry, w.dim_asset)


def hourly_building_utilization(spark: SparkSession, root: str) -> DataFrame:
    return analytics.hourly_building_utilization(_landing(spark, root).silver_telemetry)


def site_energy_spikes(spark: SparkSession, root: str) -> DataFrame:
    return analytics.site_energy_spikes(_landing(spark, root).energy_readings)


def site_hourly_load_profile(spark: SparkSession, root: str) -> DataFrame:
    return analytics.site_hourly_load_profile(_landing(spark, root).energy_readings)


def asset_type_energy_share(spark: SparkSession, root: str) -> DataFrame:
    w = _landing(spark, root)
    return analytics.asset_type_energy_share(w.energy_readings, w.dim_asset)


def list_sites(spark: SparkSession, root: str) -> DataFrame:
    return analytics.list_sites(_landing(spark, root).dim_site)


def site_assets(spark: SparkSession, root: str) -> DataFrame:
    return analytics.site_assets(_landing(spark, root).dim_asset, SITE)


def asset_daily_history(spark: SparkSession, root: str) -> DataFrame:
    """One asset's daily figures; the asset filter is applied to both inputs first.

    Filtering the combined metrics instead would not reach below the full outer
    join, so every asset's days would be aggregated before one was kept.
    """
    w = _landing(spark, root)
    mine = F.col("asset_id") == F.lit(ASSET)
    metrics = gold.asset_daily_metrics(w.silver_telemetry.where(mine), w.silver_events.where(mine))
    return analytics.asset_daily_history(metrics, ASSET)


def asset_kpis(spark: SparkSession, root: str) -> DataFrame:
    return analytics.asset_kpis(_landing(spark, root).asset_daily_metrics)


def asset_time_series(spark: SparkSession, root: str) -> DataFrame:
    return analytics.asset_time_series(_landing(spark, root).silver_telemetry, ASSET)


def daily_active_assets_approx(spark: SparkSession, root: str) -> DataFrame:
    return analytics.daily_active_assets_approx(_landing(spark, root).silver_telemetry)


# Hierarchy

def asset_graph_vertices(spark: SparkSession, root: str) -> DataFrame:
    return hierarchy.graph_vertices(_landing(spark, root).dim_asset)


def asset_graph_edges(spark: SparkSession, root: str) -> DataFrame:
    return hierarchy.graph_edges(_landing(spark, root).dim_asset)


def assets_under_site(spark: SparkSession, root: str) -> DataFrame:
    return hierarchy.assets_under_site(_landing(spark, root).dim_asset, SITE)


def parent_and_children(spark: SparkSession, root: str) -> DataFrame:
    return hierarchy.parent_and_children(_landing(spark, root).dim_asset)


def downstream_impact(spark: SparkSession, root: str) -> DataFrame:
    return hierarchy.downstream_impact(_landing(spark, root).dim_asset)


def orphan_assets(spark: SparkSession, root: str) -> DataFrame:
    return hierarchy.orphan_assets(_landing(spark, root).dim_asset)


def disconnected_assets(spark: SparkSession, root: str) -> DataFrame:
    return hierarchy.disconnected_assets(_landing(spark, root).dim_asset)


def graph_summary(spark: SparkSession, root: str) -> DataFrame:
    return hierarchy.graph_summary(_landing(spark, root).dim_asset)


def asset_details(spark: SparkSession, root: str) -> DataFrame:
    return hierarchy.asset_details(_landing(spark, root).dim_asset)


def inactive_assets(spark: SparkSession, root: str) -> DataFrame:
    w = _landing(spark, root)
    silent = analytics.silent_assets(w.silver_telemetry, w.dim_asset)
    return hierarchy.inactive_assets(w.dim_asset, silent)


def fault_downstream_impact(spark: SparkSession, root: str) -> DataFrame:
    w = _landing(spark, root)
    return hierarchy.fault_downstream_impact(w.fact_event, w.dim_asset)


def subtree_energy(spark: SparkSession, root: str) -> DataFrame:
    w = _landing(spark, root)
    return hierarchy.subtree_energy(w.energy_readings, w.dim_asset)


def hierarchy_cycles(spark: SparkSession, root: str) -> DataFrame:
    return hierarchy.hierarchy_cycles(_landing(spark, root).dim_asset)


# Reliability

def telemetry_outages(spark: SparkSession, root: str) -> DataFrame:
    w = _landing(spark, root)
    return reliability.telemetry_outages(w.silver_telemetry, w.silver_assets)


def pre_fault_conditions(spark: SparkSession, root: str) -> DataFrame:
    w = _landing(spark, root)
    return reliability.pre_fault_conditions(w.silver_events, w.silver_telemetry)


def fault_root_causes(spark: SparkSession, root: str) -> DataFrame:
    w = _landing(spark, root)
    return reliability.fault_root_causes(w.silver_events, w.silver_assets)


# Warehouse

def warehouse_build(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish the warehouse in a fresh folder; (table_name, row_count)."""
    configure(spark)
    return warehouse.build_warehouse(spark, root, new_work_dir(spark, "warehouse"), AS_OF)


def run_named_queries(spark: SparkSession, root: str) -> DataFrame:
    """Build the warehouse, then answer the six stored questions over it."""
    configure(spark)
    wh = new_work_dir(spark, "warehouse")
    warehouse.build_warehouse(spark, root, wh, AS_OF)
    return warehouse.run_named_queries(spark, wh, AS_OF)


def incremental_warehouse_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the feeds into a fresh warehouse week by week; one row per week and feed."""
    return weekly_loads.load_weeks(_landing(spark, root), new_work_dir(spark, "weekly-loads"))


def telemetry_files_load(spark: SparkSession, root: str) -> DataFrame:
    """Load all landed reading files into a fresh table of clean readings."""
    w = _landing(spark, root)
    return file_loads.load_files(read_files(spark, root), w.registered_ids, new_work_dir(spark, "reading-files"))


# Streams

def _registry_ids(spark: SparkSession, root: str) -> DataFrame:
    return _landing(spark, root).registered_ids


def stream_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Stream raw readings into a fresh bronze store and return what it holds."""
    store = new_work_dir(configure(spark), "stream")
    path = streams.stream_bronze(spark, streams.feed_source(root, "telemetry_raw"), store)
    return spark.read.parquet(path)


def stream_silver(spark: SparkSession, root: str) -> DataFrame:
    store = new_work_dir(configure(spark), "stream")
    streams.run_telemetry_silver(spark, streams.feed_source(root, "telemetry_raw"),
                                 _registry_ids(spark, root), store)
    return streams.silver_telemetry_table(spark, store)


def stream_events_silver(spark: SparkSession, root: str) -> DataFrame:
    store = new_work_dir(configure(spark), "stream")
    streams.run_events_silver(spark, streams.feed_source(root, "asset_events_raw"),
                              _registry_ids(spark, root), store)
    return streams.silver_events_table(spark, store)


def stream_gold(spark: SparkSession, root: str) -> DataFrame:
    """Stream readings and events into the seven aggregates; one row per stored figure."""
    w = _landing(spark, root)
    return gold.as_figures(streams.stream_gold(
        spark, streams.feed_source(root, "telemetry_raw"), streams.feed_source(root, "asset_events_raw"),
        w.registered_ids, w.silver_assets, new_work_dir(spark, "stream")))


def stream_hourly_energy(spark: SparkSession, root: str) -> DataFrame:
    store = new_work_dir(configure(spark), "stream")
    streams.run_telemetry_silver(spark, streams.feed_source(root, "telemetry_raw"),
                                 _registry_ids(spark, root), store,
                                 refreshers=(streams.refresh_hourly_energy,))
    return streams.gold_table(spark, store, "hourly_energy", [
        "timestamp", "site_id", "building_id", "asset_id", "avg_power", "energy_kwh"])


def stream_daily_asset_metrics(spark: SparkSession, root: str) -> DataFrame:
    store = new_work_dir(configure(spark), "stream")
    ids = _registry_ids(spark, root)
    refresh = (streams.refresh_asset_daily_metrics,)
    streams.run_telemetry_silver(spark, streams.feed_source(root, "telemetry_raw"), ids, store,
                                 refreshers=refresh)
    streams.run_events_silver(spark, streams.feed_source(root, "asset_events_raw"), ids, store,
                              refreshers=refresh)
    return streams.gold_table(spark, store, "asset_daily_metrics", [
        "date", "asset_id", "total_energy_kwh", "avg_temperature", "total_faults"])
