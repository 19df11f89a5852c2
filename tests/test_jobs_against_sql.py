"""Every job with an SQL statement of its result returns exactly those rows."""

from __future__ import annotations

import duckdb
import pytest

from assetpulse.operators.duckdb_sql import ORACLE_SQL
from assetpulse.plans import jobs

from .frames import assert_same_rows

FEEDS = ("asset_registry", "telemetry_raw", "asset_events_raw", "telemetry_json")

# Sorted outputs are compared in order; rounding near exact ties may differ by one cent.
ORDERED = {"hourly_building_utilization", "asset_daily_history"}
LOOSE = {"asset_kpis": 0.011, "daily_active_assets_approx": None}


def _duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    con.execute("SET TimeZone = 'UTC'")
    return con


@pytest.mark.parametrize("landing", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, data_dir, landing, name):
    root = f"{data_dir}/{landing}"
    got = getattr(jobs, name)(spark, root).toPandas()
    want = _duck(root).execute(ORACLE_SQL[name]).df()
    if name == "daily_active_assets_approx":
        keys = ["date", "site_id"]
        got["date"] = got["date"].astype("datetime64[us]")
        want["date"] = want["date"].astype("datetime64[us]")
        merged = got.merge(want, on=keys, suffixes=("", "_exact"), how="outer")
        assert len(merged) == len(got) == len(want)
        err = (merged["active_assets"] - merged["active_assets_exact"]).abs() / merged[
            "active_assets_exact"]
        assert (merged["active_assets"] >= 1).all() and (err <= 0.15).all()
        assert (err <= 0.05).mean() >= 0.95
        return
    if name == "asset_time_series":
        got = got.sort_values(list(got.columns)).reset_index(drop=True)
        want = want.sort_values(list(want.columns)).reset_index(drop=True)
        assert_same_rows(got, want)
        return
    tol = LOOSE.get(name)
    assert_same_rows(got, want, ordered=name in ORDERED,
                     abs_=tol if tol else 1e-9)
