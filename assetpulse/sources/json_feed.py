"""JSON reading records: landing them in the telemetry schema and checking their shape.

Each record is parsed once into a ``VARIANT``; field kinds come from
``schema_of_variant``, so a number sent as text or text sent as a number is
recognised instead of being silently converted (``from_json`` would turn the
number 12 into the text "12"). Everything stays in JVM expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assetpulse.sources.feeds import TELEMETRY_PAYLOAD

NUMERIC_FIELDS = ("temperature", "humidity", "pressure", "vibration", "power_consumption")


def _parsed(raw: DataFrame) -> DataFrame:
    """Adds ``_v`` (the record as VARIANT, null when unreadable) and ``_obj``."""
    p = raw.withColumn("_v", F.try_parse_json("record"))
    # The parser stops at the end of the first value. Text behind it shows
    # when the record has to fill a list and a field on its own.
    whole = [F.try_parse_json(F.concat(F.lit(a), "record", F.lit(b))).isNotNull()
             for a, b in (("[", "]"), ('{"r":', "}"))]
    return p.withColumn("_obj", F.coalesce(
        F.schema_of_variant("_v").startswith("OBJECT") & whole[0] & whole[1], F.lit(False)))


def _kind(name: str) -> Column:
    """The JSON kind of a field: null when missing, else e.g. VOID, STRING, DOUBLE."""
    return F.expr(f"schema_of_variant(variant_get(_v, '$.{name}'))")


def _is_number_kind(kind: Column) -> Column:
    return kind.startswith("DECIMAL") | kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT",
                                                  "DOUBLE", "FLOAT")


def _fits(name: str) -> Column:
    """True when the field is missing, null, or of its expected kind."""
    kind = _kind(name)
    expected = _is_number_kind(kind) if name in NUMERIC_FIELDS else (kind == "STRING")
    return kind.isNull() | (kind == "VOID") | expected


def _reading_fields(p: DataFrame) -> list[Column]:
    """The reading fields of parsed records; a missing or misfit one is null."""
    cols = []
    for name in TELEMETRY_PAYLOAD:
        ok = p["_obj"] & _fits(name) & (_kind(name) != "VOID")
        target = "double" if name in NUMERIC_FIELDS else "string"
        cols.append(F.when(ok, F.expr(f"try_variant_get(_v, '$.{name}', '{target}')")).alias(name))
    return cols


def json_telemetry_scan(raw: DataFrame) -> DataFrame:
    """One row per landed record: reading fields typed, misfits and junk flagged.

    ``corrupt_record`` holds the record text when it is not one complete JSON
    object or when an expected field has the wrong kind; nothing is dropped.
    """
    p = _parsed(raw)
    all_fit = reduce(lambda a, b: a & b, [_fits(n) for n in TELEMETRY_PAYLOAD])
    corrupt = F.when(~p["_obj"] | ~F.coalesce(all_fit, F.lit(False)), F.col("record"))
    return p.select("ingest_seq", "received_at", *_reading_fields(p), corrupt.alias("corrupt_record"))


def parsed_readings(raw: DataFrame) -> DataFrame:
    """Every column of ``raw`` and the reading fields of its ``record``.

    ``whole`` tells whether the record is one complete object, ``mismatch``
    whether it is not, or misses a field or has one of the wrong kind.
    """
    p = _parsed(raw)
    departs = reduce(lambda a, b: a | b, [_kind(n).isNull() | ~_fits(n) for n in TELEMETRY_PAYLOAD])
    return p.select(*raw.columns, p["_obj"].alias("whole"),
                    F.coalesce(~p["_obj"] | departs, F.lit(True)).alias("mismatch"), *_reading_fields(p))


def record_findings(raw: DataFrame) -> DataFrame:
    """Each landed record with ``findings``: its departures from the expected fields."""
    p = _parsed(raw)
    expected = F.array(*[F.lit(n) for n in TELEMETRY_PAYLOAD])
    keys = F.when(p["_obj"], F.json_object_keys("record"))
    findings = F.array_compact(F.array(*(
        [F.when(~p["_obj"], F.struct(F.lit("malformed_record").alias("finding"),
                                     F.lit(None).cast("string").alias("field_name")))]
        + [F.when(p["_obj"] & _kind(n).isNull(), F.struct(
            F.lit("missing_field").alias("finding"), F.lit(n).alias("field_name")))
           for n in TELEMETRY_PAYLOAD]
        + [F.when(p["_obj"] & ~_fits(n), F.struct(
            F.lit("wrong_type").alias("finding"), F.lit(n).alias("field_name")))
           for n in TELEMETRY_PAYLOAD]
    )))
    unexpected = F.transform(
        F.array_distinct(F.array_except(F.coalesce(keys, F.array().cast("array<string>")),
                                        expected)),
        lambda k: F.struct(F.lit("unexpected_field").alias("finding"), k.alias("field_name")))
    return p.select(*raw.columns, F.concat(findings, unexpected).alias("findings"))


def schema_check(raw: DataFrame) -> DataFrame:
    """(finding, field_name, records) for every departure from the expected fields."""
    per_record = record_findings(raw).select(F.explode("findings").alias("f"))
    return per_record.groupBy("f.finding", "f.field_name").agg(
        F.count(F.lit(1)).alias("records"))
