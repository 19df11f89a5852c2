"""Outages, conditions before faults, causes upstream, filled gaps and hierarchy totals.

All ids and readings are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from assetpulse.operators import hierarchy
from assetpulse.plans import jobs, warehouse
from assetpulse.sources import feeds

from .landing import asset, build, event, reading


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def test_an_outage_is_longer_than_a_day_and_may_still_last(spark):
    root = build(spark, [asset(1, "A1"), asset(2, "A2"), asset(3, "A3")], [
        reading(1, "2025-03-03 00:00:00", "A1"), reading(2, "2025-03-04 00:00:00", "A1"),
        reading(3, "2025-03-05 00:00:01", "A1"), reading(4, "2025-03-03 12:00:00", "A2")])
    got = {(r["asset_id"], r["outage_start"], r["outage_end"], round(r["outage_hours"], 6))
           for r in jobs.telemetry_outages(spark, root).collect()}
    assert got == {("A1", at("2025-03-04"), at("2025-03-05 00:00:01"), round(24 + 1 / 3600, 6)),
                   ("A2", at("2025-03-03 12:00"), None, round(36 + 1 / 3600, 6))}


def test_conditions_cover_exactly_the_day_before_the_fault(spark):
    root = build(spark, [asset(1, "A1"), asset(2, "A2")], [
        reading(1, "2025-03-03 10:29:59", "A1", power="1"), reading(2, "2025-03-03 10:30:00", "A1", power="3"),
        reading(3, "2025-03-03 20:00:00", "A1", power="5"), reading(4, "2025-03-04 10:29:59", "A1", power="10"),
        reading(5, "2025-03-04 10:30:00", "A1", power="31")],
        [event(1, "E1", "2025-03-04 10:30:00", "A1"), event(2, "E2", "2025-03-04 10:30:00", "A2"),
         event(3, "E3", "2025-03-04 10:30:00", "A1", event_type="Alarm")])
    rows = {r["ingest_seq"]: r for r in jobs.pre_fault_conditions(spark, root).collect()}
    assert set(rows) == {1, 2}
    assert (rows[1]["readings"], rows[1]["last_reading_at"], rows[1]["avg_power"], rows[1]["usual_power"]) == (
        3, at("2025-03-04 10:29:59"), 6.0, 10.0)
    assert (rows[2]["readings"], rows[2]["last_reading_at"], rows[2]["usual_power"]) == (0, None, None)


def test_a_fault_is_traced_to_the_furthest_asset_that_failed_in_time(spark):
    root = build(spark, [asset(1, "TOP"), asset(2, "MID", parent="TOP"), asset(3, "LOW", parent="MID")], [], [
        event(1, "E1", "2025-03-03 10:00:00", "TOP"), event(2, "E2", "2025-03-04 09:00:00", "MID"),
        event(3, "E3", "2025-03-04 10:00:00", "LOW"), event(4, "E4", "2025-03-04 10:00:01", "LOW")])
    got = {r["event_id"]: (r["root_asset_id"], r["root_levels"], r["root_fault_at"])
           for r in jobs.fault_root_causes(spark, root).collect()}
    top, mid = at("2025-03-03 10:00"), at("2025-03-04 09:00")
    assert got == {"E1": (None, None, None), "E2": ("TOP", 1, top), "E3": ("TOP", 2, top), "E4": ("MID", 1, mid)}


def test_a_filled_temperature_saves_its_reading(spark):
    root = build(spark, [asset(1, "A1")], [
        reading(1, "2025-03-03 00:00:00", "A1", temperature="21", humidity="NA"),
        reading(2, "2025-03-03 00:15:00", "A1", temperature="500"),
        reading(3, "2025-03-05 00:00:00", "A1", temperature="ERR"),
        reading(4, "2025-03-05 00:15:00", "A1", temperature=None, sensor="other")])
    got = {r["ingest_seq"]: (r["temperature"], r["humidity"], r["filled"])
           for r in jobs.fill_missing_readings(spark, root).collect()}
    assert got == {1: (21.0, None, []), 3: (21.0, 40.0, ["temperature"])}


def test_totals_of_a_deep_chain_and_of_a_cycle_with_a_tail(spark):
    depth = 300
    rows = [(f"C{i:03d}", f"C{i - 1:03d}" if i else None) for i in range(depth)]
    rows += [("X", "Z"), ("Y", "X"), ("Z", "Y"), ("T1", "Y"), ("T2", "T1"), ("S", "S"), ("U", "S")]
    assets = spark.createDataFrame(rows, "asset_id string, parent_asset_id string")
    own = assets.selectExpr("asset_id", "1L AS own")
    got = {r["asset_id"]: (r["total"], r["cycle_size"]) for r in hierarchy.subtree_totals(assets, own).collect()}
    want = {f"C{i:03d}": (depth - i, None) for i in range(depth)}
    want |= {"X": (5, 3), "Y": (5, 3), "Z": (5, 3), "T1": (2, None), "T2": (1, None), "S": (2, 1), "U": (1, None)}
    assert got == want


def test_csv_feeds_load_as_the_same_rows_in_parquet(spark, tmp_path):
    message = 'left "as is", \\ twice\\\\\nsecond line\r\n  third '
    readings = [reading(i, f"2025-03-03 {i:02d}:00:00", "A1", temperature=str(i)) for i in range(1, 9)]
    root = build(spark, [asset(1, "A1", name=" Pümpe, 1 "), asset(2, "A2", site=None)], readings,
                 [event(1, "E1", "2025-03-03 00:00:00", "A1", message=message), event(2, "E2", None, "A1")])
    for name, payload in (("asset_registry", feeds.ASSET_PAYLOAD), ("telemetry_raw", feeds.TELEMETRY_PAYLOAD),
                          ("asset_events_raw", feeds.EVENT_PAYLOAD)):
        (feeds.read_feed(spark, root, name).repartitionByRange(3, "ingest_seq").sortWithinPartitions("ingest_seq")
         .select(*payload).write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False,
                                         ignoreTrailingWhiteSpace=False).csv(f"{tmp_path}/csv/{name}"))
    feeds.land_csv(spark, f"{tmp_path}/csv", f"{tmp_path}/landed")
    for job in (jobs.assets_bronze, jobs.silver_telemetry, jobs.silver_events, jobs.fact_energy):
        assert sorted(map(str, job(spark, f"{tmp_path}/landed").collect())) == sorted(
            map(str, job(spark, root).collect()))
    assert jobs.silver_events(spark, f"{tmp_path}/landed").first()["message"] == message
    counts = {r["table_name"]: r["row_count"] for r in warehouse.build_warehouse(
        spark, f"{tmp_path}/landed", f"{tmp_path}/warehouse").collect()}
    assert len(counts) == 14 and counts["fact_energy"] == 8 and counts["dim_asset"] == 2
