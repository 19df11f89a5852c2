"""All seven streamed aggregates equal those computed in one go over the streamed rows."""

from __future__ import annotations

from assetpulse.operators import gold
from assetpulse.plans import jobs
from assetpulse.plans.landing import gold_from

from .frames import assert_same_rows
from .landing import asset, build


def test_streamed_aggregates_equal_the_batch_ones(spark, data_dir):
    root = f"{data_dir}/odd"
    want = gold.as_figures(gold_from(jobs.stream_silver(spark, root), jobs.stream_events_silver(spark, root),
                                     jobs.silver_assets(spark, root)))
    got = jobs.stream_gold(spark, root).toPandas()
    assert got["table_name"].nunique() == 7
    assert_same_rows(got, want.toPandas())


def test_without_valid_input_there_are_no_figures(spark):
    assert jobs.stream_gold(spark, build(spark, [asset(1, "A1")])).count() == 0
