"""Near copies are found however few rows a partition has. All texts are made up for the tests."""

from __future__ import annotations

import pytest

from assetpulse.llm import near_duplicates


@pytest.mark.parametrize("partitions", [1, 200])
def test_groups_do_not_depend_on_partitions(spark, partitions):
    words = [f"w{i}" for i in range(60)]
    rows = [(1, " ".join(words)), (2, " ".join([*words[:-1], "new"])), (3, "another text that stands alone")]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        placed = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 4)
        assert {r["doc_id"]: r["component_id"] for r in placed.collect()} == {1: 1, 2: 1, 3: 3}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
