"""Jobs over many readings move and keep little for each: digests, typed columns, rejected rows only."""

from __future__ import annotations

from assetpulse.operators import audit, cleaning, quarantine, star
from assetpulse.operators.cleaning import compare_digest, telemetry_compare_key
from assetpulse.plans.landing import Landing
from assetpulse.session import configure

from .landing import asset, build, reading

AT = "2025-03-03 00:00:00"


def plan_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_repeats_are_looked_for_among_rejected_readings_only(spark):
    rows = [reading(1, AT, "A1"), reading(2, AT, "A1"), reading(3, AT, "A1", temperature="500"),
            reading(4, AT, "A1", temperature="500.0"), reading(5, AT, "B9"), reading(6, None, "A1", power="x")]
    w = Landing(spark, build(spark, [asset(1, "A1")], rows))
    rejects = quarantine.telemetry_rejects(w.telemetry_bronze, w.registered_ids)
    assert {r["ingest_seq"]: r["reasons"] for r in rejects.collect()} == {
        3: ["temperature_out_of_range"], 5: ["unknown_asset"], 6: ["invalid_timestamp", "power_missing"]}
    # Both sides of the search for first rows, the rows and their groups, leave clean readings out.
    assert plan_of(rejects).count("(size(reasons") == 2


def test_equal_readings_are_matched_by_a_short_digest(spark):
    rows = [reading(1, AT, "A1", humidity="40"), reading(2, AT, "A1", humidity="40.0"), reading(3, AT, "A1", humidity="x"),
            reading(4, AT, "A1", humidity="-0"), reading(5, AT, "A1", humidity="0"), reading(6, AT, "A1", humidity=None)]
    telemetry = Landing(spark, build(spark, [asset(1, "A1")], rows)).telemetry_bronze
    digests = [r[0] for r in telemetry.orderBy("ingest_seq").select(compare_digest(telemetry_compare_key(telemetry))).collect()]
    assert {len(d) for d in digests} == {16}
    assert digests[0] == digests[1] and digests[3] == digests[4] and len(set(digests)) == 4
    repeats = audit.duplicate_telemetry_rows(telemetry)
    assert sorted(map(tuple, repeats.collect())) == [(2, 1), (5, 4)]
    assert "md5" in plan_of(repeats)


def test_silver_for_several_tables_is_stored_by_column(spark):
    w = Landing(spark, build(spark, [asset(1, "A1")], [reading(1, AT, "A1")]))
    assert all(f.endswith(".parquet") for f in w.checkpointed_silver()["silver_telemetry"].inputFiles())
    assert w.checkpointed_silver()["silver_telemetry"].inputFiles()


def test_a_task_takes_a_small_part_of_a_file_unless_a_size_is_set(spark):
    size = "spark.sql.files.maxPartitionBytes"
    other = spark.newSession()
    assert configure(other).conf.get(size) == "16m"
    other.conf.set(size, "1m")
    assert configure(other).conf.get(size) == "1m"


def test_references_are_counted_by_value_before_they_are_looked_up(spark):
    w = Landing(spark, build(spark, [asset(1, "A1")], [reading(n, AT, "A1", site="S9", power=str(n)) for n in (1, 2, 3)]))
    violations = star.constraint_violations(w.star_tables_once())
    found = {(r["table_name"], r["rule"]): r["violations"] for r in violations.collect() if r["violations"]}
    assert found == {("fact_telemetry", "fk:site_id"): 3, ("fact_energy", "fk:site_id"): 3}
    assert plan_of(violations).count("sum(_times#") == len(star.FOREIGN_KEYS)


def test_readings_are_not_moved_to_find_their_asset(spark, monkeypatch):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        folder = build(spark, [asset(1, "A1")], [reading(1, AT, "A1"), reading(2, AT, "B9")])
        joins = []
        for most in (1, 0):
            monkeypatch.setattr(cleaning, "HELD_IDS", most)
            silver = Landing(spark, folder).silver_telemetry
            assert [r["ingest_seq"] for r in silver.collect()] == [1]
            joins.append("BroadcastHashJoin" in silver._jdf.queryExecution().executedPlan().toString())
        assert joins == [True, False]
    finally:
        spark.conf.set(threshold, before)


def test_gaps_are_filled_with_one_shuffle_of_all_readings(spark):
    rows = [reading(1, AT, "A1", humidity="40"), reading(2, "2025-03-03 01:00:00", "A1", humidity=None)]
    w = Landing(spark, build(spark, [asset(1, "A1")], rows))
    filled = cleaning.fill_missing_readings(w.telemetry_bronze, w.registered_ids)
    assert {r["ingest_seq"]: (r["humidity"], r["filled"]) for r in filled.collect()} == {1: (40, []), 2: (40, ["humidity"])}
    plan = filled._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    # All readings for their days, those again for what days carry over, and that itself by sensor and back.
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    assert sum("REPARTITION_BY_COL" in line for line in moved) == 2 and len(moved) <= 5
