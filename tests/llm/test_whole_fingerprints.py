"""Fingerprints cover every paragraph of a text. All texts are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from assetpulse.llm import fingerprints


def test_any_single_edit_of_a_long_text_shows(spark):
    lines = [f"Line number {i}" for i in range(300)]
    edits = [[*lines[:k], "new", *lines[k + 1:]] for k in range(0, 300, 30)]
    rows = [(k, "\n".join(lines), "\n".join(e), "\n".join(lines[:100])) for k, e in enumerate(edits)]
    found = fingerprints.compare_versions(spark.createDataFrame(
        [*rows, (99, None, "", "x")], "doc_id long, text string, edited_text string, next_text string")).collect()
    *edited, empty = sorted(found)
    assert len({r["edited_fingerprint"] for r in edited} | {edited[0]["fingerprint"]}) == len(edits) + 1
    for r in edited:
        assert r["near_edited"] == pytest.approx(299 / 301) and r["near_next"] == pytest.approx(100 / 300)
    assert (empty["near_edited"], empty["near_next"]) == (1, 0)


def test_larger_tables_settle_what_the_smallest_cannot(spark, monkeypatch):
    # Without the comparison of whole arrays, only a table that peels gives the right likeness.
    monkeypatch.setattr(fingerprints, "exclusive", lambda left, right: F.array().cast("array<bigint>"))
    lines = [f"Line number {i}" for i in range(300)]
    rows = [(n, "\n".join(lines), "\n".join(lines[n:]), "\n".join(lines[:300 - n])) for n in (5, 40, 120, 280)]
    found = fingerprints.compare_versions(spark.createDataFrame(
        rows, "doc_id long, text string, edited_text string, next_text string")).collect()
    assert {r["doc_id"]: r["near_edited"] for r in found} == {n: (300 - n) / 300 for n, *_ in rows}
    assert {r["doc_id"]: r["near_next"] for r in found} == {n: (300 - n) / 300 for n, *_ in rows}


def test_tables_too_small_for_a_difference_are_not_tried(spark, monkeypatch):
    peeled = fingerprints.peeled
    monkeypatch.setattr(fingerprints, "peeled", lambda table, size: F.raise_error(F.lit("too small")).cast(
        "array<bigint>") if size == 27 else peeled(table, size))
    rows = [("\n".join(f"Line number {i}" for i in range(200)), "\n".join(f"Other line {i}" for i in range(200)))]
    digests = [fingerprints.paragraph_digests(F.col(c)) for c in ("old", "new")]
    found = spark.createDataFrame(rows, "old string, new string").select(
        F.size(fingerprints.differing_digests(*digests, fingerprints.SIZES[1:])).alias("n")).first()
    assert found["n"] == 400
