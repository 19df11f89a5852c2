"""Reading files as devices send them: CSV with its own header, or one JSON object per line.

A landed file is one row with its whole text. Fields are found by their names,
so columns can come in any order and others are ignored. Each record keeps its
number within the file and a sign of whether it fits the telemetry schema.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assetpulse.functions import rules as R
from assetpulse.sources.feeds import TELEMETRY_PAYLOAD
from assetpulse.sources.json_feed import parsed_readings

FILE_SCHEMA = T.StructType([
    T.StructField("file_seq", T.LongType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("format", T.StringType(), False),
    T.StructField("landed_at", T.TimestampType(), False),
    T.StructField("content", T.StringType(), False),
])

# A value in double quotes can hold commas, line breaks and doubled quotes; a
# quote that is never closed reaches to the end of the file.
QUOTED = r'"[^"]*+(?:"|\z)'
VALUE = rf"(?:(?:{QUOTED})++[^,\r\n]*+|[^,\r\n]*+)"
RECORD = f"({VALUE}(?:,{VALUE})*+)"
PLACE = ("file_seq", "record_no")
#: What both formats are read into.
RECORD_COLUMNS = (*PLACE, "record", "whole", "mismatch", *TELEMETRY_PAYLOAD)


def read_files(spark: SparkSession, root: str) -> DataFrame:
    """The landed files of ``root/telemetry_files.parquet``."""
    return spark.read.schema(FILE_SCHEMA).parquet(f"{root}/telemetry_files.parquet")


def _unquoted(value: Column) -> Column:
    inner = F.replace(F.regexp_replace(value, r'^"|"\z', ""), F.lit('""'), F.lit('"'))
    return F.when(value.startswith('"'), inner).otherwise(value)


def _values(record: Column) -> Column:
    """The values of a CSV record, without their quotes."""
    found = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({VALUE})"), F.lit(1))
    return F.transform(found, _unquoted)


def csv_records(files: DataFrame) -> DataFrame:
    """The data records of CSV files, with their values under the header's names.

    A record is whole when it has as many values as the header. It does not
    fit the schema when it is not whole, when an expected column is missing,
    or when a measure holds something that is not a number.
    """
    lines = F.filter(F.regexp_extract_all("content", F.lit(RECORD), F.lit(1)), lambda r: r != "")
    split = files.where("format = 'csv'").select("file_seq", lines.alias("_lines"))
    headed = R.computed_once(split, [_values(F.get("_lines", F.lit(0))).alias("_names")])
    records = headed.select("file_seq", "_names", F.posexplode("_lines").alias("record_no", "record")).where("record_no > 0")
    valued = R.computed_once(records, [_values(F.col("record")).alias("_values")])

    def field(name: str) -> Column:
        place = F.array_position("_names", name)
        return R.null_tokens_to_null(F.when(place > 0, F.try_element_at("_values", place.cast("int"))))

    texts = R.computed_once(valued, [field(name).alias(f"_{name}") for name in TELEMETRY_PAYLOAD])
    whole = F.size("_values") == F.size("_names")
    strange = [F.col(f"_{m}").isNotNull() & ~R.is_number(f"_{m}") for m in R.MEASURES]
    missing = F.size(F.array_except(F.array(*map(F.lit, TELEMETRY_PAYLOAD)), F.col("_names"))) > 0
    return texts.select(
        *PLACE, "record", whole.alias("whole"), reduce(or_, strange, ~whole | missing).alias("mismatch"),
        *[(R.number_value(f"_{name}") if name in R.MEASURES else F.col(f"_{name}")).alias(name) for name in TELEMETRY_PAYLOAD])


def json_records(files: DataFrame) -> DataFrame:
    """The lines of JSON files, read like the records of gateways.

    A line is whole when it is one complete object. It does not fit the schema
    when it is not whole or a field is missing or of the wrong kind.
    """
    lines = F.filter(F.split("content", r"\r?\n"), lambda line: F.trim(line) != "")
    records = files.where("format = 'json'").select("file_seq", F.posexplode(lines).alias("_at", "record"))
    parsed = parsed_readings(records.select("file_seq", (F.col("_at") + 1).alias("record_no"), "record"))
    return parsed.select(*PLACE, "record", "whole", "mismatch", *[
        F.col(name) if name in R.MEASURES else R.null_tokens_to_null(name).alias(name) for name in TELEMETRY_PAYLOAD])


def file_records(files: DataFrame) -> DataFrame:
    """All data records of landed files, numbered from 1 within their file."""
    return csv_records(files).unionByName(json_records(files))
