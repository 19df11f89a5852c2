"""Streaming jobs: micro-batch boundaries and restarts do not change what is stored."""

from __future__ import annotations

import os
import shutil
import tempfile
import time

import pyspark.sql.functions as F
import pytest

from assetpulse.operators.cleaning import registered_ids
from assetpulse.sources.feeds import assets_bronze, read_feed
from assetpulse.streaming import jobs as streams

from .frames import assert_same_rows


def _split(spark, root: str, name: str, parts: int) -> list[str]:
    """Write a landed feed as ``parts`` single-file chunks in landing order."""
    out = tempfile.mkdtemp(prefix=f"split-{name}-", dir="/tmp")
    raw = read_feed(spark, root, name)
    lo, hi = raw.agg(F.min("ingest_seq"), F.max("ingest_seq")).first()
    step = (hi - lo) // parts + 1
    files = []
    for i in range(parts):
        chunk = raw.where((F.col("ingest_seq") >= lo + i * step)
                          & (F.col("ingest_seq") < lo + (i + 1) * step))
        path = f"{out}/chunk-{i}"
        chunk.coalesce(1).write.parquet(path)
        files.append(next(f"{path}/{f}" for f in os.listdir(path) if f.endswith(".parquet")))
    return files


def _stage(files: list[str], folder: str, first: int) -> None:
    """Copy chunks into the streamed folder, each one newer than the one before."""
    for i, f in enumerate(files):
        target = f"{folder}/part-{first + i:03d}.parquet"
        shutil.copyfile(f, target)
        stamp = time.time() - 1000 + (first + i) * 10
        os.utime(target, (stamp, stamp))


@pytest.fixture(scope="module")
def landing(data_dir):
    return f"{data_dir}/sf0.001"


def test_silver_stream_ignores_batch_boundaries_and_restarts(spark, landing):
    ids = registered_ids(assets_bronze(read_feed(spark, landing, "asset_registry")))
    whole = tempfile.mkdtemp(prefix="stream-whole-", dir="/tmp")
    streams.run_telemetry_silver(spark, streams.feed_source(landing, "telemetry_raw"), ids, whole,
                                 refreshers=(streams.refresh_hourly_energy,))
    expected = streams.silver_telemetry_table(spark, whole).toPandas()
    expected_hourly = spark.read.parquet(f"{whole}/gold/hourly_energy").toPandas()

    files = _split(spark, landing, "telemetry_raw", 4)
    staged = tempfile.mkdtemp(prefix="stream-src-", dir="/tmp")
    store = tempfile.mkdtemp(prefix="stream-parts-", dir="/tmp")
    _stage(files[:2], staged, 0)
    # First run sees half the files, one per micro-batch, then stops.
    streams.run_telemetry_silver(spark, staged, ids, store, max_files_per_trigger=1,
                                 refreshers=(streams.refresh_hourly_energy,))
    _stage(files[2:], staged, 2)
    # The restart resumes from the checkpoint and processes the rest.
    streams.run_telemetry_silver(spark, staged, ids, store, max_files_per_trigger=1,
                                 refreshers=(streams.refresh_hourly_energy,))
    got = streams.silver_telemetry_table(spark, store).toPandas()
    assert_same_rows(got, expected)
    got_hourly = spark.read.parquet(f"{store}/gold/hourly_energy").toPandas()
    cols = list(expected_hourly.columns)
    assert_same_rows(got_hourly[cols], expected_hourly[cols], rel=1e-12)


def test_bronze_stream_restart_keeps_every_row_once(spark, landing):
    files = _split(spark, landing, "telemetry_raw", 3)
    staged = tempfile.mkdtemp(prefix="bronze-src-", dir="/tmp")
    store = tempfile.mkdtemp(prefix="bronze-", dir="/tmp")
    _stage(files[:1], staged, 0)
    streams.stream_bronze(spark, staged, store, max_files_per_trigger=1)
    _stage(files[1:], staged, 1)
    streams.stream_bronze(spark, staged, store, max_files_per_trigger=1)
    streams.stream_bronze(spark, staged, store, max_files_per_trigger=1)
    got = spark.read.parquet(f"{store}/bronze_telemetry")
    raw = read_feed(spark, landing, "telemetry_raw")
    assert got.count() == raw.count()
    assert got.select("ingest_seq").distinct().count() == raw.count()


def test_stream_repeats_count_only_within_an_hour_of_arrival(spark):
    import datetime as dt

    from .landing import asset, build, reading

    t0 = dt.datetime(2025, 3, 3, 8, 0, 0)
    same = dict(temperature="20.0", power="5.0")
    readings = [
        reading(1, "2025-03-03 08:00:00", "A1", landed=t0, **same),
        reading(2, "2025-03-03 08:00:00", "A1", landed=t0 + dt.timedelta(minutes=60), **same),
        reading(3, "2025-03-03 08:00:00", "A1", landed=t0 + dt.timedelta(minutes=121), **same),
        reading(4, "2025-03-03 09:00:00", "A1", landed=t0 + dt.timedelta(minutes=1), **same),
        reading(5, "2025-03-03 09:00:00", "A1", landed=t0 + dt.timedelta(minutes=51), **same),
        reading(6, "2025-03-03 09:00:00", "A1", landed=t0 + dt.timedelta(minutes=101), **same),
        reading(7, "2025-03-03 09:00:00", "A1", landed=t0 + dt.timedelta(minutes=151), **same),
    ]
    root = build(spark, [asset(1, "A1")], readings)
    store = tempfile.mkdtemp(prefix="stream-rule-", dir="/tmp")
    ids = registered_ids(assets_bronze(read_feed(spark, root, "asset_registry")))
    streams.run_telemetry_silver(spark, streams.feed_source(root, "telemetry_raw"), ids, store)
    kept = sorted(r["ingest_seq"] for r in streams.silver_telemetry_table(spark, store).collect())
    # 2 arrives exactly an hour after 1; 3 comes 61 minutes after 2; 5, 6, 7 each follow the
    # previous copy within the hour, so they repeat however far they are from 4.
    assert kept == [1, 3, 4]


def test_readings_are_remembered_by_digests_of_one_length(spark, landing):
    ids = registered_ids(assets_bronze(read_feed(spark, landing, "asset_registry")))
    store = tempfile.mkdtemp(prefix="stream-state-", dir="/tmp")
    streams.run_telemetry_silver(spark, streams.feed_source(landing, "telemetry_raw"), ids, store)
    lengths = spark.read.parquet(f"{store}/state/seen_telemetry").select(F.octet_length("_k")).distinct().collect()
    assert [r[0] for r in lengths] == [32]
