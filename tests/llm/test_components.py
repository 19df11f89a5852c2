"""Components of graphs that fit one partition and of larger ones. All links are made up for the tests."""

from __future__ import annotations

import pytest

from assetpulse.llm import common, components


@pytest.mark.parametrize("rows", [5, 100_000])
def test_chains_rings_and_links_to_oneself(spark, monkeypatch, rows):
    monkeypatch.setattr(components, "packed", lambda df: common.packed(df, rows))
    links = [*((i, i + 1) for i in range(40, 10, -1)), (50, 52), (52, 51), (51, 50), (60, 60), (71, 70), (71, 70)]
    found = components.components(spark.createDataFrame(links, "a long, b long").repartition(4)).collect()
    assert sorted(map(tuple, found)) == [*((i, 11) for i in range(11, 42)), (50, 50), (51, 50), (52, 50), (70, 70), (71, 70)]


def test_a_long_chain_that_fits_one_partition_takes_few_jobs(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)], "a long, b long")
    tracker, group = spark.sparkContext.statusTracker(), "components of a chain"
    spark.sparkContext.setJobGroup(group, group)
    try:
        assert components.components(links).where("component = 0").count() == 301
        jobs = [tracker.getJobInfo(j) for j in tracker.getJobIdsForGroup(group)]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) <= 12
