"""Pairs are found among many texts that are almost as similar. All texts are made up for the tests."""

from __future__ import annotations

from assetpulse.llm import near_duplicates


def test_partners_in_a_crowd_just_below_the_threshold(spark):
    # Any two texts share 177 of 223 words, which is too few; partners share 178 of 222, which is enough.
    shared = [f"common{i}" for i in range(177)]
    rows = [(i, " ".join([*shared, f"pair{i // 2}", *(f"own{i}x{k}" for k in range(22))])) for i in range(160)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 1).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i // 2 * 2 for i in range(160)}


def test_pairs_of_a_crowd_grow_with_its_documents_only(spark, monkeypatch):
    shared, handed, confirmed = [f"common{i}" for i in range(170)], [], near_duplicates.confirmed

    def counted(pairs, *others):
        handed.append(pairs.count())
        return confirmed(pairs, *others)

    monkeypatch.setattr(near_duplicates, "confirmed", counted)
    rows = [(i, " ".join([*shared, *(f"own{i}x{k}" for k in range(30))])) for i in range(300)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 1)
    assert found.where("kept").count() == len(rows)
    # One neighbour in each order, where all pairs would be 44,850.
    assert sum(handed) <= near_duplicates.ORDERS * len(rows)
