"""Build small landing folders from rows written in a test.

All ids, names and readings here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import SparkSession

from assetpulse.sources.feeds import FEED_SCHEMAS

T0 = dt.datetime(2025, 3, 3, 0, 0, 0)


def asset(seq, asset_id, name="Pump", site="SITE_A", building="BLDG_1", parent=None,
          asset_type="Pump", manufacturer="Acme", installed="2020-01-01"):
    return (seq, asset_id, name, asset_type, manufacturer, installed, site, building, parent)


def reading(seq, ts, asset_id, temperature="20.0", power="10.0", site="SITE_A",
            building="BLDG_1", mode="NORMAL", humidity="40", pressure="101", vibration="0.5",
            sensor=None, landed=None):
    landed = landed or T0 + dt.timedelta(seconds=seq)
    return (seq, ts, site, building, asset_id, sensor or f"S_{asset_id}", temperature, humidity,
            pressure, vibration, power, mode, landed)


def event(seq, event_id, ts, asset_id, event_type="Fault", severity="High", message="m",
          landed=None):
    landed = landed or T0 + dt.timedelta(seconds=seq)
    return (seq, event_id, ts, asset_id, event_type, severity, message, landed)


def build(spark: SparkSession, assets=(), readings=(), events=(), records=()) -> str:
    """Write the rows as a landing folder and return its path."""
    root = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    for name, rows in (("asset_registry", assets), ("telemetry_raw", readings),
                       ("asset_events_raw", events), ("telemetry_json", records)):
        spark.createDataFrame(list(rows), FEED_SCHEMAS[name]).coalesce(1).write.parquet(
            f"{root}/{name}.parquet")
    return root
