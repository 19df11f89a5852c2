"""Stored tables: Parquet folders below a warehouse root.

A warehouse build writes every table of one run into its own run folder and
marks the folder complete only after the last table is stored. Readers open
the newest complete run, so they never see a mix of two runs, and a failed
run leaves the previous tables untouched.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetpulse.session import new_work_dir

COMPLETE_MARKER = "_run_complete"


def new_run_id() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def run_dir(root: str, run_id: str) -> str:
    return f"{root}/runs/{run_id}"


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def stored_once(df: DataFrame, purpose: str) -> DataFrame:
    """The rows of ``df``, written to a fresh folder below the shared root and read from it.

    Readings stored by column take a small part of the room that a checkpoint
    of whole rows needs, and later steps read only the columns they use.
    """
    path = new_work_dir(df.sparkSession, purpose)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mark_complete(spark: SparkSession, root: str, run_id: str, tables: list[str]) -> None:
    """Publish a run: readers only ever pick runs carrying this marker."""
    marker = spark.createDataFrame([(run_id, tables)], "run_id string, tables array<string>")
    marker.coalesce(1).write.mode("overwrite").json(f"{run_dir(root, run_id)}/{COMPLETE_MARKER}")


def current_run(spark: SparkSession, root: str) -> str:
    """Id of the newest complete run below ``root``."""
    try:
        markers = spark.read.schema("run_id string, tables array<string>").json(
            f"{root}/runs/*/{COMPLETE_MARKER}")
        row = markers.agg(F.max("run_id").alias("run_id")).first()
    except AnalysisException:
        row = None
    if row is None or row["run_id"] is None:
        raise FileNotFoundError(f"no complete warehouse run below {root}")
    return row["run_id"]


def read_table(spark: SparkSession, root: str, name: str, run_id: str | None = None) -> DataFrame:
    """A table of the given run, or of the newest complete run."""
    rid = run_id or current_run(spark, root)
    return spark.read.parquet(f"{run_dir(root, rid)}/{name}")


def partitioned_write(df: DataFrame, path: str, date_col: str = "timestamp",
                      site_col: str = "site_id", sort_cols: tuple[str, ...] = ("asset_id",
                                                                              "timestamp")) -> None:
    """Lay a fact out by day, then site, sorted by asset and time within each file.

    Range partitioning on (date, site, asset, time) spreads a hot site-day over
    several tasks instead of one, and keeps each file's rows sorted so Parquet
    min/max statistics skip row groups on asset and time filters. Only the
    (date, site) partitions present in ``df`` are replaced.
    """
    laid = df.withColumn("date", F.to_date(date_col))
    order = ["date", site_col, *sort_cols]
    (
        laid.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date", site_col)
        .parquet(path)
    )


def create_star_tables(spark: SparkSession, root: str) -> list[str]:
    """Create the seven star tables, empty and with their declared schemas, where absent.

    Returns the names it created; existing tables are left as they are.
    """
    from assetpulse.operators.star import STAR_SCHEMAS

    created = []
    for name, schema in STAR_SCHEMAS.items():
        path = f"{root}/{name}"
        try:
            spark.read.parquet(path)
        except AnalysisException:
            spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
            created.append(name)
    return created
