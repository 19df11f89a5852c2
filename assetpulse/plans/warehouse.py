"""Warehouse build: audit, clean, load the star schema and the gold aggregates.

Order of work:

1. The quality audit runs over the raw feeds and its report is written first.
   Findings never stop the build.
2. Silver is stored once, so the audit, the star tables and the aggregates all
   read the same cleaned rows.
3. The star tables' declared keys, required columns and references are
   checked before any table is written. The counts are stored with the run;
   a strict run fails on a violation, naming the rules, and leaves the
   previously published tables untouched.
4. All fourteen tables are written into a fresh run folder, which is
   published by a completion marker only after the last table is stored.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetpulse.operators import analytics, audit, cleaning, star
from assetpulse.plans.landing import Landing, gold_from
from assetpulse.sources import store

STAR_AND_GOLD = (
    "dim_site", "dim_building", "dim_asset", "dim_time", "fact_telemetry", "fact_energy",
    "fact_event", "hourly_energy", "daily_asset_utilization", "daily_environment",
    "daily_fault_stats", "site_daily_metrics", "building_daily_metrics", "asset_daily_metrics",
)


class ConstraintViolation(RuntimeError):
    """The star tables break declared rules; nothing was published."""


def quality_report(figures: DataFrame, flags: DataFrame, run_at: str) -> DataFrame:
    """The audit as one nested document: execution_time, summary per feed, details.

    ``figures`` are the (feed, metric, value) audit rows and ``flags`` the
    per-reading flags they were counted from.
    """

    def feed_summary(feed: str, plain: list[str]) -> DataFrame:
        rows = figures.where(F.col("feed") == feed)
        fields = [F.max(F.when(F.col("metric") == m, F.col("value"))).alias(m) for m in plain]
        missing = F.map_from_entries(F.sort_array(F.collect_list(F.when(
            F.col("metric").startswith("missing:"),
            F.struct(F.substring_index("metric", ":", -1).alias("k"), F.col("value").alias("v"))))))
        return rows.agg(F.struct(*fields, missing.alias("missing_values")).alias(feed))

    base = ["total_records", "duplicates"]
    ids_times = ["invalid_asset_ids_count", "invalid_timestamps_count"]
    tele_extra = ["temp_outliers_count", "power_outliers_count", "late_arriving_count"]
    summary = (feed_summary("assets", base)
               .crossJoin(feed_summary("telemetry", base + ids_times + tele_extra))
               .crossJoin(feed_summary("events", base + ids_times)))

    # The distinct unknown ids of the whole feed: one list, as the report carries it.
    unknown = audit.flagged_unknown_ids(flags).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("first_seq", "asset_id"))),
                    lambda s: s["asset_id"]).alias("invalid_asset_ids"))
    samples = audit.flagged_samples(flags)

    def sample_list(sample_set: str, out: str, value_name: str | None) -> DataFrame:
        cols = [F.col("rank"), F.col("timestamp"), F.col("asset_id")]
        if value_name:
            cols.append(F.col("value").alias(value_name))
        # At most five rows per set, so the list is bounded.
        picked = samples.where(F.col("sample_set") == sample_set).agg(
            F.sort_array(F.collect_list(F.struct(*cols))).alias("_s"))
        return picked.select(F.transform("_s", lambda s: s.dropFields("rank")).alias(out))

    details = (unknown
               .crossJoin(sample_list("temperature", "outlier_temp_samples", "temperature"))
               .crossJoin(sample_list("power", "outlier_power_samples", "power_consumption"))
               .crossJoin(sample_list("late", "late_arriving_samples", None)))
    return summary.crossJoin(details).select(
        F.lit(run_at).alias("execution_time"),
        F.struct("assets", "telemetry", "events").alias("summary"),
        F.struct(F.struct("invalid_asset_ids", "outlier_temp_samples", "outlier_power_samples",
                          "late_arriving_samples").alias("telemetry")).alias("details"),
    )


def write_quality_report(landing: Landing, path: str, run_at: str,
                         groups: DataFrame | None = None) -> DataFrame:
    """Audit the feeds, store the figures and the JSON report; return the stored figures.

    The per-reading flags are stored first (``path/telemetry_flags``), so the
    readings are parsed once; figures, samples and id lists are read from them.
    """
    spark = landing.spark
    store.write_table(audit.telemetry_flags(landing.telemetry_bronze, landing.registered_ids),
                      f"{path}/telemetry_flags")
    flags = spark.read.parquet(f"{path}/telemetry_flags")
    figures = audit.quality_audit(landing.assets_bronze, landing.telemetry_bronze,
                                  landing.events_bronze, landing.registered_ids, flags=flags,
                                  groups=groups)
    store.write_table(figures, f"{path}/figures")
    stored = spark.read.parquet(f"{path}/figures")
    quality_report(stored, flags, run_at).coalesce(1).write.mode("overwrite").json(
        f"{path}/report")
    return stored


def build_warehouse(spark: SparkSession, landing_root: str, warehouse_root: str,
                    run_at: str | None = None, strict: bool = False) -> DataFrame:
    """Build and publish one warehouse run; returns (table_name, row_count).

    Raw feeds carry key and reference defects, so the tables are stored whole,
    with the checks' counts beside them as ``constraint_violations``. With
    ``strict`` any violation fails the run before a table is written.
    """
    run_at = run_at or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    landing = Landing(spark, landing_root)
    run_id = store.new_run_id()
    out = store.run_dir(warehouse_root, run_id)

    # One aggregate of equal readings serves the audit's duplicate count and silver.
    store.write_table(cleaning.reading_groups(landing.telemetry_bronze),
                      f"{out}/silver/reading_groups")
    groups = spark.read.parquet(f"{out}/silver/reading_groups")
    write_quality_report(landing, f"{out}/quality_report", run_at, groups)

    store.write_table(cleaning.silver_from_groups(groups, landing.registered_ids),
                      f"{out}/silver/silver_telemetry")
    for name in ("silver_assets", "silver_events"):
        store.write_table(getattr(landing, name), f"{out}/silver/{name}")
    silver = {n: spark.read.parquet(f"{out}/silver/{n}") for n in
              ("silver_assets", "silver_telemetry", "silver_events")}
    a, t, e = silver["silver_assets"], silver["silver_telemetry"], silver["silver_events"]
    tables = {
        "dim_site": star.dim_site(a), "dim_building": star.dim_building(a),
        "dim_asset": star.dim_asset(a), "dim_time": star.dim_time(t, e),
        "fact_telemetry": star.fact_telemetry(t, stored=True),
        "fact_energy": star.fact_energy(t, stored=True),
        "fact_event": star.fact_event(e),
    }

    store.write_table(star.constraint_violations(tables), f"{out}/constraint_violations")
    violations = spark.read.parquet(f"{out}/constraint_violations").where(F.col("violations") > 0)
    # One row per declared rule at most: a small, bounded collect.
    broken = [f"{r['table_name']}.{r['rule']} ({r['violations']})" for r in violations.collect()]
    if broken and strict:
        raise ConstraintViolation("star tables violate declared rules: " + ", ".join(broken))

    for name, df in tables.items():
        store.write_table(df, f"{out}/{name}")
    for name, df in gold_from(t, e, a).items():
        store.write_table(df, f"{out}/{name}")
    store.mark_complete(spark, warehouse_root, run_id, list(STAR_AND_GOLD))

    counts = [
        spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        for name in STAR_AND_GOLD
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def named_questions(as_of: str) -> dict[str, Callable[[Callable[[str], DataFrame]], DataFrame]]:
    """The six stored questions, each over a table reader."""
    return {
        "top_energy_assets": lambda t: analytics.top_energy_assets(t("fact_energy"), t("dim_asset")),
        "avg_daily_site_energy": lambda t: analytics.avg_daily_site_energy(t("fact_energy")),
        "frequent_fault_assets": lambda t: analytics.frequent_fault_assets(
            t("fact_event"), t("dim_asset"), as_of),
        "silent_assets": lambda t: analytics.silent_assets(t("fact_telemetry"), t("dim_asset")),
        "hourly_building_utilization": lambda t: analytics.hourly_building_utilization(
            t("fact_telemetry")),
        "site_energy_spikes": lambda t: analytics.site_energy_spikes(t("fact_energy")),
    }


def run_named_queries(spark: SparkSession, warehouse_root: str, as_of: str,
                      questions: dict[str, Callable] | None = None) -> DataFrame:
    """Answer each stored question over the published tables, isolating failures.

    Each answer is stored as its own table under the run's ``answers`` folder
    and opened as the view ``answer_<question>``, so ``spark.table`` reads it. A
    question that fails is reported with status ``error`` and never raised; it
    has no view.
    """
    run_id = store.current_run(spark, warehouse_root)
    base = store.run_dir(warehouse_root, run_id)

    def table(name: str) -> DataFrame:
        return spark.read.parquet(f"{base}/{name}")

    statuses = []
    for name, question in (questions or named_questions(as_of)).items():
        try:
            path = f"{base}/answers/{name}"
            store.write_table(question(table), path)
            answer = spark.read.parquet(path)
            statuses.append((name, "ok", answer.count()))
            answer.createOrReplaceTempView(f"answer_{name}")
        except Exception:
            spark.catalog.dropTempView(f"answer_{name}")
            statuses.append((name, "error", None))
    return spark.createDataFrame(statuses, "query_name string, status string, row_count bigint")


def named_query(spark: SparkSession, warehouse_root: str, name: str,
                as_of: str) -> DataFrame:
    """One stored question by name, over the newest published tables."""
    base = store.run_dir(warehouse_root, store.current_run(spark, warehouse_root))
    return named_questions(as_of)[name](lambda t: spark.read.parquet(f"{base}/{t}"))
