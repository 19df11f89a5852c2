"""Property tests of the exact helpers against brute-force versions (values made up)."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from assetpulse.functions.rules import round_half_up_ratio
from assetpulse.operators.star import number_rows

SLOW = settings(max_examples=12, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])


def _half_up(n: int, d: int) -> float:
    q = Fraction(n, d) * 100
    units = (abs(q.numerator) * 2 + q.denominator) // (2 * q.denominator)
    return float(-units if q < 0 else units) / 100


@SLOW
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(1, 10**6)), min_size=1,
                max_size=40))
def test_ratio_rounding_is_exact_half_up(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(round_half_up_ratio(F.col("n"), F.col("d"))).collect()]
    assert got == [_half_up(n, d) for n, d in pairs]


@SLOW
@given(st.sets(st.integers(0, 10**12), min_size=1, max_size=60), st.integers(1, 7))
def test_numbering_is_gap_free_in_order_under_any_partitioning(spark, seqs, parts):
    df = spark.createDataFrame([(s,) for s in seqs], "seq long").repartition(parts)
    got = sorted((r["seq"], r["n"]) for r in number_rows(df, "seq", "n", rows_per_bucket=4,
                                                          max_buckets=8).collect())
    assert [n for _, n in got] == list(range(1, len(seqs) + 1))
    assert [s for s, _ in got] == sorted(seqs)
