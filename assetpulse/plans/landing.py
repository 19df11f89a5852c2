"""One landing folder seen through every layer: bronze, silver, star and gold.

Each attribute is a lazily built DataFrame plan; nothing runs until an action.
Jobs that need the same rows several times (the warehouse build) store silver
once and read it back instead of recomputing it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from assetpulse.operators import cleaning, gold, star
from assetpulse.sources import feeds as fd
from assetpulse.sources.store import stored_once


class Landing:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.feeds = fd.Feeds.from_folder(spark, root)

    # bronze
    @cached_property
    def assets_bronze(self) -> DataFrame:
        return fd.assets_bronze(self.feeds.assets)

    @cached_property
    def telemetry_bronze(self) -> DataFrame:
        return fd.telemetry_bronze(self.feeds.telemetry)

    @cached_property
    def events_bronze(self) -> DataFrame:
        return fd.events_bronze(self.feeds.events)

    @cached_property
    def registered_ids(self) -> DataFrame:
        return cleaning.registered_ids(self.assets_bronze)

    # silver
    @cached_property
    def silver_assets(self) -> DataFrame:
        return cleaning.silver_assets(self.assets_bronze)

    @cached_property
    def silver_telemetry(self) -> DataFrame:
        return cleaning.silver_telemetry(self.telemetry_bronze, self.registered_ids)

    @cached_property
    def silver_events(self) -> DataFrame:
        return cleaning.silver_events(self.events_bronze, self.registered_ids)

    def checkpointed_silver(self) -> dict[str, DataFrame]:
        """The three silver tables, each computed once into the shared checkpoint folder.

        For jobs that read silver many times (every star table at once), so
        the raw feeds are parsed and deduplicated once instead of per table.
        """
        if not hasattr(self, "_checkpointed"):
            self._checkpointed = {
                n: stored_once(getattr(self, n), n)
                for n in ("silver_assets", "silver_telemetry", "silver_events")}
        return self._checkpointed

    def star_tables_once(self) -> dict[str, DataFrame]:
        """The seven star tables built from checkpointed silver."""
        c = self.checkpointed_silver()
        a, t, e = c["silver_assets"], c["silver_telemetry"], c["silver_events"]
        return {
            "dim_site": star.dim_site(a), "dim_building": star.dim_building(a),
            "dim_asset": star.dim_asset(a), "dim_time": star.dim_time(t, e),
            "fact_telemetry": star.fact_telemetry(t, stored=True),
            "fact_energy": star.fact_energy(t, stored=True), "fact_event": star.fact_event(e),
        }

    # star
    @cached_property
    def dim_site(self) -> DataFrame:
        return star.dim_site(self.silver_assets)

    @cached_property
    def dim_building(self) -> DataFrame:
        return star.dim_building(self.silver_assets)

    @cached_property
    def dim_asset(self) -> DataFrame:
        return star.dim_asset(self.silver_assets)

    @cached_property
    def dim_time(self) -> DataFrame:
        return star.dim_time(self.silver_telemetry, self.silver_events)

    @cached_property
    def fact_telemetry(self) -> DataFrame:
        return star.fact_telemetry(self.silver_telemetry)

    @cached_property
    def fact_energy(self) -> DataFrame:
        return star.fact_energy(self.silver_telemetry)

    @cached_property
    def fact_event(self) -> DataFrame:
        return star.fact_event(self.silver_events)

    @cached_property
    def energy_readings(self) -> DataFrame:
        """fact_energy's columns without its numbering, for aggregates that ignore ids."""
        return self.silver_telemetry.select(
            "timestamp", "site_id", "building_id", "asset_id", "power_consumption")

    @cached_property
    def star_tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in star.STAR_TABLES}

    # gold
    @cached_property
    def events_with_assets(self) -> DataFrame:
        return gold.events_with_assets(self.silver_events, self.silver_assets)

    @cached_property
    def asset_daily_metrics(self) -> DataFrame:
        return gold.asset_daily_metrics(self.silver_telemetry, self.silver_events)


def gold_from(telemetry: DataFrame, events: DataFrame, assets: DataFrame) -> dict[str, DataFrame]:
    """The seven gold aggregates over cleaned readings, events and registry."""
    return {
        "hourly_energy": gold.hourly_energy(telemetry),
        "daily_asset_utilization": gold.daily_asset_utilization(telemetry),
        "daily_environment": gold.daily_environment(telemetry),
        "daily_fault_stats": gold.daily_fault_stats(events),
        "site_daily_metrics": gold.site_daily_metrics(telemetry, events, assets),
        "building_daily_metrics": gold.building_daily_metrics(telemetry, events, assets),
        "asset_daily_metrics": gold.asset_daily_metrics(telemetry, events),
    }
