"""Edge cases of the cleaning, audit, aggregation and hierarchy rules on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest

from assetpulse.plans import jobs, warehouse
from assetpulse.plans.landing import Landing
from assetpulse.sources import store

from .landing import asset, build, event, reading


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_null_tokens_become_null_and_are_never_outliers(spark):
    root = build(spark, [asset(1, "A1", site="NA")],
                 [reading(1, "2025-03-03 00:00:00", "A1", temperature="NaN"),
                  reading(2, "2025-03-03 00:15:00", "A1", temperature=" NA")])
    b = jobs.telemetry_bronze(spark, root)
    assert rows(b, "ingest_seq", "temperature") == [(1, None), (2, " NA")]
    assert jobs.silver_assets(spark, root).first()["site_id"] is None
    assert jobs.temperature_outliers(spark, root).count() == 0


def test_first_landed_registry_line_wins_whatever_the_file_order(spark):
    root = build(spark, [asset(7, "A1", name="later"), asset(3, "A1", name="first"),
                         asset(5, "A1", name="middle")])
    assert rows(jobs.silver_assets(spark, root), "asset_name") == [("first",)]
    assert rows(jobs.duplicate_asset_rows(spark, root), "ingest_seq", "first_seq") == [
        (5, 3), (7, 3)]


def test_padded_id_passes_the_audit_but_not_cleaning(spark):
    root = build(spark, [asset(1, "A1")],
                 [reading(1, "2025-03-03 00:00:00", " A1"),
                  reading(2, "2025-03-03 00:00:00", "A1\t"),
                  reading(3, "2025-03-03 00:00:00", "a1"),
                  reading(4, "2025-03-03 00:00:00", None)])
    unknown = rows(jobs.unknown_asset_rows(spark, root), "ingest_seq")
    assert unknown == [(3,), (4,)]
    assert jobs.silver_telemetry(spark, root).count() == 0
    reasons = {r["ingest_seq"]: r["reasons"] for r in jobs.quarantine_rows(spark, root).collect()}
    assert all(v == ["unknown_asset"] for v in reasons.values()) and len(reasons) == 4


@pytest.mark.parametrize("text", [None, "INVALID_TIME", "2025-02-30 08:15:00", "2024",
                                  "2025-03-04T10:15:00Z", "2025-03-04 10:15:00.000",
                                  " 2025-03-04 10:15:00", "2025-03-04 24:00:00"])
def test_invalid_times_are_listed_and_never_raise(spark, text):
    root = build(spark, [asset(1, "A1")], [reading(1, text, "A1")],
                 [event(1, "E1", text, "A1")])
    assert jobs.invalid_timestamp_rows(spark, root).count() == 2
    assert jobs.silver_telemetry(spark, root).count() == 0
    assert jobs.silver_events(spark, root).count() == 0


def test_range_bounds_are_inclusive_and_junk_is_not_an_outlier(spark):
    temps = ["-50", "100", "100.01", None, "abc"]
    root = build(spark, [asset(1, "A1")],
                 [reading(i + 1, f"2025-03-03 00:0{i}:00", "A1", temperature=t)
                  for i, t in enumerate(temps)])
    assert rows(jobs.silver_telemetry(spark, root), "temperature") == [(-50.0,), (100.0,)]
    assert rows(jobs.temperature_outliers(spark, root), "temperature") == [(100.01,)]


def test_late_is_strictly_older_than_a_day_before_the_newest(spark):
    root = build(spark, [asset(1, "A1")],
                 [reading(1, "2025-03-04 12:00:00", "A1"),
                  reading(2, "2025-03-03 12:00:00", "A1"),
                  reading(3, "2025-03-03 11:59:59", "A1")])
    assert rows(jobs.late_telemetry_rows(spark, root), "ingest_seq") == [(3,)]
    assert jobs.silver_telemetry(spark, root).count() == 3


def test_measures_compare_by_value_and_text_otherwise(spark):
    root = build(spark, [asset(1, "A1")],
                 [reading(1, "2025-03-03 00:00:00", "A1", temperature="21.0"),
                  reading(2, "2025-03-03 00:00:00", "A1", temperature="21.00"),
                  reading(3, "2025-03-03 00:00:00", "A1", temperature="21.0", humidity="x"),
                  reading(4, "2025-03-03 00:00:00", "A1", temperature="21.0", humidity="X")])
    assert rows(jobs.duplicate_telemetry_rows(spark, root), "ingest_seq", "first_seq") == [(2, 1)]
    assert rows(jobs.silver_telemetry(spark, root), "ingest_seq") == [(1,), (3,), (4,)]


def test_calendar_parts_use_monday_zero_iso_week_and_calendar_year(spark):
    root = build(spark, [asset(1, "A1")],
                 [reading(1, "2021-01-01 10:00:00", "A1"), reading(2, "2024-01-06 10:00:00", "A1")])
    got = rows(jobs.dim_time(spark, root), "time_id", "day_of_week", "week", "year", "is_weekend")
    assert got == [("2021-01-01 10:00:00", 4, 53, 2021, 0), ("2024-01-06 10:00:00", 5, 1, 2024, 1)]


def test_fact_ids_are_one_to_n_in_landing_order_on_every_run(spark):
    readings = [reading(s, f"2025-03-03 00:{s % 60:02d}:00", "A1") for s in (40, 7, 19, 3, 25)]
    root = build(spark, [asset(1, "A1")], readings)
    for _ in range(2):
        got = rows(jobs.fact_energy(spark, root), "energy_id", "timestamp")
        assert [g[0] for g in got] == [1, 2, 3, 4, 5]
        assert [g[1].minute for g in got] == [3, 7, 19, 25, 40]


def test_null_keys_are_dropped_per_aggregate(spark):
    root = build(spark, [asset(1, "A1")],
                 [reading(1, "2025-03-03 00:00:00", "A1", building=None)])
    assert jobs.hourly_energy(spark, root).count() == 0
    assert jobs.building_daily_metrics(spark, root).count() == 0
    assert jobs.site_daily_metrics(spark, root).count() == 1
    assert jobs.asset_daily_metrics(spark, root).count() == 1


def test_energy_is_a_quarter_hour_per_reading_and_rounds_half_up(spark):
    root = build(spark, [asset(1, "A1")],
                 [reading(1, "2025-03-03 00:00:00", "A1", power="10"),
                  reading(2, "2025-03-03 01:00:00", "A1", power="10"),
                  reading(3, "2025-03-04 00:00:00", "A1", power="2.01"),
                  reading(4, "2025-03-04 00:15:00", "A1", power="2.01")])
    daily = {r["date"].day: r["total_energy_kwh"] for r in
             jobs.asset_daily_metrics(spark, root).collect()}
    assert daily == {3: 5.0, 4: 1.005}
    assert jobs.top_energy_assets(spark, root).first()["total_energy_kwh"] == 6.01
    assert rows(jobs.avg_daily_site_energy(spark, root), "avg_daily_energy_kwh") == [(3.0,)]


def test_utilization_denominators_differ_between_daily_and_hourly(spark):
    root = build(spark, [asset(1, "A1")],
                 [reading(1, "2025-03-03 00:00:00", "A1", mode="NORMAL"),
                  reading(2, "2025-03-03 00:15:00", "A1", mode=None),
                  reading(3, "2025-03-04 00:00:00", "A1", mode=None)])
    daily = {r["date"].day: r["utilization_rate"] for r in
             jobs.daily_asset_utilization(spark, root).collect()}
    assert daily == {3: 1.0, 4: None}
    hourly = rows(jobs.hourly_building_utilization(spark, root), "utilization_percentage")
    assert hourly == [(0.0,), (50.0,)]


def test_event_only_day_counts_every_event_with_zero_readings(spark):
    root = build(spark, [asset(1, "A1")], [reading(1, "2025-03-03 00:00:00", "A1")],
                 [event(1, "E1", "2025-03-05 09:00:00", "A1", event_type="Warning")])
    day = [r for r in jobs.site_daily_metrics(spark, root).collect() if r["date"].day == 5][0]
    assert (day["total_energy_kwh"], day["avg_temperature"], day["total_faults"]) == (0.0, 0.0, 1)


def test_top_assets_break_ties_by_id(spark):
    assets = [asset(i, f"A{i:02d}") for i in range(11, 0, -1)]
    readings = [reading(i, "2025-03-03 00:00:00", f"A{i:02d}") for i in range(1, 12)]
    root = build(spark, assets, readings)
    got = [r["asset_id"] for r in jobs.top_energy_assets(spark, root).collect()]
    assert got == [f"A{i:02d}" for i in range(1, 11)]


def test_fault_window_includes_its_start(spark):
    cutoff = dt.datetime(2025, 3, 1)
    ev = [event(i, f"E{i}", (cutoff + dt.timedelta(hours=i)).strftime("%Y-%m-%d %H:%M:%S"), "A1")
          for i in range(1, 11)]
    ev += [event(i + 20, f"F{i}", (cutoff + dt.timedelta(hours=i)).strftime(
        "%Y-%m-%d %H:%M:%S"), "A2") for i in range(1, 11)]
    ev.append(event(40, "F0", "2025-03-01 00:00:00", "A2"))
    ev.append(event(41, "X0", "2025-02-28 23:59:59", "A1"))
    root = build(spark, [asset(1, "A1"), asset(2, "A2")], [], ev)
    assert rows(jobs.frequent_fault_assets(spark, root), "asset_id", "fault_count") == [("A2", 11)]


def test_silence_is_measured_against_the_newest_reading(spark):
    root = build(spark, [asset(1, "A1"), asset(2, "A2"), asset(3, "A3")],
                 [reading(1, "2025-03-04 12:00:00", "A1"),
                  reading(2, "2025-03-03 12:00:00", "A2")])
    assert rows(jobs.silent_assets(spark, root), "asset_id") == [("A3",)]
    none = build(spark, [asset(1, "A1"), asset(2, "A2")])
    assert jobs.silent_assets(spark, none).count() == 2


def test_spikes_compare_with_the_previous_reporting_day(spark):
    def day(seq, d, site, power):
        return reading(seq, f"2025-03-{d:02d} 00:00:00", "A1", power=str(power), site=site)
    readings = [day(1, 3, "S1", 400), day(2, 5, "S1", 604),
                day(3, 3, "S2", 400), day(4, 4, "S2", 600),
                day(5, 3, "S3", 0), day(6, 4, "S3", 40)]
    root = build(spark, [asset(1, "A1")], readings)
    got = rows(jobs.site_energy_spikes(spark, root), "site_id", "previous_day_energy_kwh",
               "current_day_energy_kwh", "percentage_increase")
    assert got == [("S1", 100.0, 151.0, 51.0)]


def test_hierarchy_cycles_and_deep_chains_end(spark):
    assets = [asset(1, "C1", parent="C3"), asset(2, "C2", parent="C1"),
              asset(3, "C3", parent="C2"), asset(4, "SELF", parent="SELF"),
              asset(5, "ORPHAN", site=None, building=None)]
    chain = [asset(10 + i, f"N{i:03d}", parent=f"N{i - 1:03d}" if i else None) for i in range(150)]
    root = build(spark, assets + chain)
    pairs = jobs.downstream_impact(spark, root)
    per = {r["asset_id"]: r["n"] for r in pairs.groupBy("asset_id").count()
           .withColumnRenamed("count", "n").collect()}
    assert per["C1"] == per["C2"] == per["C3"] == 2
    assert per["N000"] == 149 and per["N148"] == 1 and "SELF" not in per
    cycles = rows(jobs.hierarchy_cycles(spark, root), "asset_id", "cycle_size")
    assert cycles == [("C1", 3), ("C2", 3), ("C3", 3), ("SELF", 1)]
    disconnected = rows(jobs.disconnected_assets(spark, root), "asset_id")
    assert ("SELF",) not in disconnected and ("ORPHAN",) not in disconnected
    kids = {r["asset_id"]: list(r["children"]) for r in
            jobs.parent_and_children(spark, root).collect()}
    assert kids["SELF"] == ["SELF"] and kids["N149"] == []


def test_subtree_energy_counts_each_descendant_once(spark):
    assets = [asset(1, "P"), asset(2, "C", parent="P"), asset(3, "G", parent="C")]
    readings = [reading(1, "2025-03-03 00:00:00", "C", power="4"),
                reading(2, "2025-03-03 00:00:00", "G", power="8")]
    root = build(spark, assets, readings)
    got = rows(jobs.subtree_energy(spark, root), "asset_id", "own_energy_kwh",
               "subtree_energy_kwh")
    assert got == [("C", 1.0, 3.0), ("G", 2.0, 2.0), ("P", 0.0, 3.0)]


def test_constraint_failure_publishes_nothing(spark, tmp_path):
    root = build(spark, [asset(1, "A1", parent="MISSING")],
                 [reading(1, "2025-03-03 00:00:00", "A1")],
                 [event(1, "E1", "2025-03-03 00:00:00", "A1", message="one"),
                  event(2, "E1", "2025-03-03 00:00:00", "A1", message="two")])
    checks = {(r["table_name"], r["rule"]): r["violations"] for r in
              jobs.constraint_violations(spark, root).collect()}
    assert checks[("fact_event", "pk:event_id")] == 1
    assert checks[("dim_asset", "fk:parent_asset_id")] == 1
    assert sum(checks.values()) == 2
    wh = str(tmp_path / "wh")
    with pytest.raises(warehouse.ConstraintViolation, match="fk:parent_asset_id"):
        warehouse.build_warehouse(spark, root, wh, "2025-03-31 00:00:00", strict=True)
    with pytest.raises(FileNotFoundError):
        store.current_run(spark, wh)


def test_warehouse_rerun_stores_identical_tables(spark, tmp_path):
    root = build(spark, [asset(1, "A1")],
                 [reading(2, "2025-03-03 00:00:00", "A1"), reading(1, "2025-03-03 00:15:00", "A1")],
                 [event(1, "E1", "2025-03-03 00:00:00", "A1")])
    wh = str(tmp_path / "wh")
    first = rows(warehouse.build_warehouse(spark, root, wh, "t"), "table_name", "row_count")
    run1 = store.current_run(spark, wh)
    second = rows(warehouse.build_warehouse(spark, root, wh, "t"), "table_name", "row_count")
    run2 = store.current_run(spark, wh)
    assert first == second and run1 != run2
    a = rows(store.read_table(spark, wh, "fact_energy", run1), "energy_id", "timestamp")
    b = rows(store.read_table(spark, wh, "fact_energy", run2), "energy_id", "timestamp")
    assert a == b and [x[0] for x in a] == [1, 2]
    answers = {r["query_name"]: (r["status"], r["row_count"]) for r in
               warehouse.run_named_queries(spark, wh, "2025-03-31 00:00:00").collect()}
    assert answers["top_energy_assets"] == ("ok", 1) and len(answers) == 6
    assert [r["asset_id"] for r in spark.table("answer_top_energy_assets").collect()] == ["A1"]


def test_failing_question_is_reported_not_raised(spark, tmp_path):
    root = build(spark, [asset(1, "A1")], [reading(1, "2025-03-03 00:00:00", "A1")])
    wh = str(tmp_path / "wh")
    warehouse.build_warehouse(spark, root, wh, "t")

    def broken(table):
        return table("no_such_table")

    questions = dict(warehouse.named_questions("2025-03-31 00:00:00"), broken=broken)
    answers = {r["query_name"]: r["status"] for r in
               warehouse.run_named_queries(spark, wh, "x", questions).collect()}
    assert answers["broken"] == "error" and answers["silent_assets"] == "ok"


def test_json_records_keep_misfits_for_inspection(spark):
    landed = dt.datetime(2025, 3, 3)
    recs = [
        (1, "G1", landed, '{"timestamp":"2025-03-03 00:00:00","asset_id":"A1","temperature":21.5,'
                          '"power_consumption":"12.5","firmware":"1.2"}'),
        (2, "G1", landed, '{"timestamp":"2025-03-03 00:00:00","asset_id":7'),
        (3, "G1", landed, '[1, 2]'),
        (4, "G1", landed, '{"timestamp":null,"asset_id":"A1","temperature":3}'),
    ]
    root = build(spark, [asset(1, "A1")], records=recs)
    scan = {r["ingest_seq"]: r for r in jobs.json_telemetry_scan(spark, root).collect()}
    assert scan[1]["temperature"] == 21.5 and scan[1]["power_consumption"] is None
    assert scan[1]["corrupt_record"] is not None
    assert scan[2]["corrupt_record"] is not None and scan[3]["asset_id"] is None
    assert scan[4]["corrupt_record"] is None and scan[4]["temperature"] == 3.0
    found = {(r["finding"], r["field_name"]): r["records"] for r in
             jobs.schema_check(spark, root).collect()}
    assert found[("malformed_record", None)] == 2
    assert found[("unexpected_field", "firmware")] == 1
    assert found[("wrong_type", "power_consumption")] == 1
    assert found[("missing_field", "site_id")] == 2


def test_severely_mismatched_batch_is_diverted_whole(spark):
    landed = dt.datetime(2025, 3, 3, 10, 5)
    good = '{"timestamp":"2025-03-03 10:00:00","site_id":"S","building_id":"B","asset_id":"A1",' \
           '"sensor_id":"X","temperature":1,"humidity":1,"pressure":1,"vibration":1,' \
           '"power_consumption":1,"operating_mode":"NORMAL"}'
    recs = [(1, "G1", landed, good), (2, "G1", landed, "not json"), (3, "G1", landed, "{"),
            (4, "G2", landed, good)]
    root = build(spark, [asset(1, "A1")], [reading(1, "2025-03-03 00:00:00", "A1")], records=recs)
    verdicts = {(r["feed"], r["source"]): r["diverted"] for r in
                jobs.schema_mismatch_divert(spark, root).collect()}
    assert verdicts == {("json", "G1"): True, ("json", "G2"): False, ("telemetry", None): False}


def test_quality_report_is_one_json_document_matching_the_figures(spark, tmp_path):
    root = build(spark, [asset(1, "A1"), asset(2, "A1", name="again")],
                 [reading(1, "2025-03-04 12:00:00", "A1", temperature="150"),
                  reading(2, "2025-03-01 12:00:00", "ZZ", power="-1"),
                  reading(3, "bad", "A1")])
    path = str(tmp_path / "audit")
    figures = {(r["feed"], r["metric"]): r["value"] for r in
               warehouse.write_quality_report(Landing(spark, root), path, "2025-03-31 00:00:00")
               .collect()}
    report = spark.read.json(f"{path}/report")
    assert report.count() == 1
    doc = report.first().asDict(recursive=True)
    assert doc["execution_time"] == "2025-03-31 00:00:00"
    tele = doc["summary"]["telemetry"]
    assert tele["total_records"] == figures[("telemetry", "total_records")] == 3
    assert tele["temp_outliers_count"] == 1 and tele["power_outliers_count"] == 1
    assert tele["late_arriving_count"] == 1 and tele["invalid_timestamps_count"] == 1
    assert doc["summary"]["assets"]["duplicates"] == 1
    assert doc["details"]["telemetry"]["invalid_asset_ids"] == ["ZZ"]
    assert [s["asset_id"] for s in doc["details"]["telemetry"]["late_arriving_samples"]] == ["ZZ"]
    assert doc["summary"]["telemetry"]["missing_values"]["timestamp"] == 0


def test_partitioned_facts_prune_and_rewrite_only_present_partitions(spark, tmp_path):
    readings = [reading(1, "2025-03-03 00:00:00", "A1", site="S1"),
                reading(2, "2025-03-03 01:00:00", "B1", site="S2"),
                reading(3, "2025-03-04 00:00:00", "A1", site="S1"),
                reading(4, "2025-03-04 00:00:00", "A2", site=None)]
    root = build(spark, [asset(1, "A1"), asset(2, "A2"), asset(3, "B1")], readings)
    path = str(tmp_path / "fact_energy")
    store.partitioned_write(jobs.fact_energy(spark, root), path)
    stored = spark.read.parquet(path)
    assert stored.count() == 4 and stored.where("site_id IS NULL").count() == 1
    picked = stored.where("date = DATE'2025-03-03' AND site_id = 'S1'")
    assert picked.count() == 1
    plan = picked._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "date" in filters and "site_id" in filters
    newer = build(spark, [asset(1, "A1")], [reading(9, "2025-03-04 05:00:00", "A1", site="S1")])
    store.partitioned_write(jobs.fact_energy(spark, newer), path)
    again = spark.read.parquet(path)
    assert again.where("date = DATE'2025-03-04' AND site_id = 'S1'").count() == 1
    assert again.where("date = DATE'2025-03-03'").count() == 2


def test_csv_scan_numbers_rows_in_file_order_and_keeps_text(spark, tmp_path):
    from assetpulse.sources.feeds import ASSET_PAYLOAD, csv_scan

    folder = tmp_path / "registry"
    folder.mkdir()
    header = ",".join(ASSET_PAYLOAD)
    (folder / "a.csv").write_text(header + "\nA1,Pump one,Pump,Acme ,2020-01-01,SITE_A,BLDG_1,\n"
                                  "A2,\"Fan, two\",Fan,Acme,unknown,SITE_A,,A1\n")
    (folder / "b.csv").write_text(header + "\nA3,Meter,Meter,Acme,01/02/2020,NA,BLDG_2,A9\n")
    df = csv_scan(spark, str(folder), ASSET_PAYLOAD)
    got = rows(df, "ingest_seq", "asset_id", "asset_name", "manufacturer", "building_id")
    assert got == [(1, "A1", "Pump one", "Acme ", "BLDG_1"), (2, "A2", "Fan, two", "Acme", None),
                   (3, "A3", "Meter", "Acme", "BLDG_2")]


def test_missing_values_are_flagged_then_filled_on_request(spark):
    from assetpulse.operators.cleaning import fill_missing

    root = build(spark, [asset(1, "A1")],
                 [reading(1, "2025-03-03 00:00:00", "A1", humidity=None, mode=None),
                  reading(2, "2025-03-03 00:15:00", "A1", temperature="bad")])
    flags = {r["ingest_seq"]: r for r in jobs.missing_reading_flags(spark, root).collect()}
    assert flags[1]["missing_humidity"] and flags[1]["missing_mode"]
    assert not flags[1]["missing_temperature"] and flags[2]["missing_temperature"]
    filled = fill_missing(jobs.silver_telemetry(spark, root), {"humidity": 45.0}).first()
    assert filled["humidity"] == 45.0 and filled["humidity_filled"]


def test_star_tables_are_created_once_with_declared_schemas(spark, tmp_path):
    from assetpulse.operators.star import STAR_SCHEMAS

    root = str(tmp_path / "star")
    assert sorted(store.create_star_tables(spark, root)) == sorted(STAR_SCHEMAS)
    assert store.create_star_tables(spark, root) == []
    stored = spark.read.parquet(f"{root}/fact_energy")
    assert stored.count() == 0 and stored.columns == STAR_SCHEMAS["fact_energy"].fieldNames()


def test_lookups_for_chosen_ids_include_unregistered_ones(spark):
    from assetpulse.operators import hierarchy

    root = build(spark, [asset(1, "P"), asset(2, "C", parent="P"), asset(3, "G", parent="C")])
    assets = jobs.dim_asset(spark, root)
    got = {r["asset_id"]: (r["parent_asset_id"], list(r["children"])) for r in
           hierarchy.parent_and_children(assets, ["C", "NOPE"]).collect()}
    assert got == {"C": ("P", ["G"]), "NOPE": (None, [])}
    down = rows(hierarchy.downstream_impact(assets, ["P", "NOPE"]), "asset_id", "descendant_id")
    assert down == [("P", "C"), ("P", "G")]
    assert rows(hierarchy.asset_details(assets, ["G", "NOPE"]), "asset_id") == [("G",)]
    assert rows(hierarchy.assets_under_site(assets, None), "asset_id") == []


def test_one_stored_question_by_name(spark, tmp_path):
    root = build(spark, [asset(1, "A1"), asset(2, "A2")],
                 [reading(1, "2025-03-03 00:00:00", "A1")])
    wh = str(tmp_path / "wh")
    warehouse.build_warehouse(spark, root, wh, "t")
    got = warehouse.named_query(spark, wh, "silent_assets", "2025-03-31 00:00:00")
    assert rows(got, "asset_id") == [("A2",)]


@pytest.mark.parametrize("landing", ["sf0.001", "odd"])
def test_silver_from_stored_groups_equals_direct_silver(spark, data_dir, landing):
    from assetpulse.operators import cleaning

    w = Landing(spark, f"{data_dir}/{landing}")
    groups = cleaning.reading_groups(w.telemetry_bronze)
    a = cleaning.silver_from_groups(groups, w.registered_ids).toPandas()
    b = w.silver_telemetry.toPandas()
    key = "ingest_seq"
    a, b = a.sort_values(key).reset_index(drop=True), b.sort_values(key).reset_index(drop=True)
    assert a.equals(b)
    dups = groups.selectExpr("sum(copies - 1)").first()[0]
    assert dups == jobs.duplicate_telemetry_rows(spark, f"{data_dir}/{landing}").count()
