"""Very small and very large measures, and records that only look whole. All rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from assetpulse.functions import rules as R
from assetpulse.operators import gold
from assetpulse.session import configure
from assetpulse.sources.json_feed import json_telemetry_scan, schema_check

NOON = datetime(2025, 3, 3, 12)


def readings(spark, power, pressure=1.0, n=1):
    rows = [(NOON, "S", "B", "A", 1.0, 1.0, pressure, 1.0, power)] * n
    return spark.createDataFrame(rows, "timestamp timestamp, site_id string, building_id string, asset_id string, "
                                 "temperature double, humidity double, pressure double, vibration double, power_consumption double")


def test_small_readings_add_up(spark):
    row = gold.hourly_energy(readings(spark, 4e-7, n=10)).first()
    assert row["avg_power"] == pytest.approx(4e-7, rel=1e-12)
    assert row["energy_kwh"] == pytest.approx(1e-6, rel=1e-12)


def test_a_huge_pressure_is_averaged(spark):
    assert gold.daily_environment(readings(spark, 1.0, 1e30)).first()["avg_pressure"] == 1e30


def test_exact_ties_round_up(spark):
    ratio = R.round_half_up_ratio(F.lit(1).cast("decimal(38,18)"), F.lit(8))
    assert spark.range(1).select(ratio.alias("x")).first()["x"] == 0.13


def test_records_with_text_behind_the_object_are_corrupt(spark):
    configure(spark)
    texts = ['{"asset_id":"A1"}', '{"asset_id":"A1"} rest', '{"asset_id":"A1"}{"b":1}', '{"asset_id":"A1"},{"b":1}',
             '{"asset_id":"A1"}]', '{"asset_id":"A0","asset_id":"A1"}']
    raw = spark.createDataFrame([(i, "g", NOON, t) for i, t in enumerate(texts)],
                                "ingest_seq long, gateway_id string, received_at timestamp, record string")
    found = {r["ingest_seq"]: r for r in json_telemetry_scan(raw).collect()}
    assert [i for i, r in found.items() if r["corrupt_record"] is None] == [0, 5]
    assert found[5]["asset_id"] == "A1"
    assert schema_check(raw).where("finding = 'malformed_record'").first()["records"] == 4
