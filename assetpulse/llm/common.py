"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assetpulse.session import shared_root

#: A word is a run of characters other than the ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame) -> DataFrame:
    """The rows of ``df``, written once to the shared checkpoint folder.

    Later reads do not recompute them, and they outlive any executor.
    """
    shared_root(df.sparkSession)
    return df.checkpoint()


def packed(df: DataFrame, rows: int = 100_000) -> DataFrame:
    """The stored rows of ``df`` in partitions of about so many.

    A small table then lies in one partition, where Spark joins and groups it
    without a shuffle. Large ones keep their partitions.
    """
    kept = stored(df)
    return kept.coalesce(1 + kept.count() // rows)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def running_totals(df: DataFrame, group: str, order: str, value: str, out: str) -> DataFrame:
    """Add the sum of ``value`` over the earlier rows of the same group.

    ``order`` is a 64-bit hash, so its top 12 bits cut every group into 4,096
    even runs. The runs are summed first and each row is then only compared
    with the rows of its own run, so a group that holds most of the table is
    still shared out among tasks. ``group`` must not be null.
    """
    runs = df.withColumn("_run", F.shiftrightunsigned(F.col(order), 52))
    earlier = Window.partitionBy(group).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    starts = (runs.groupBy(group, "_run").agg(F.sum(value).alias("_sum"))
              .select(group, "_run", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start")))
    within = (Window.partitionBy(group, "_run").orderBy(order, value)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (runs.join(starts, [group, "_run"])
            .withColumn(out, F.col("_start") + F.coalesce(F.sum(value).over(within), F.lit(0)))
            .drop("_run", "_start"))
