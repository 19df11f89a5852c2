"""Reading files against hand-written rows and a plain reading of all files. The files' texts are made up for the test."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json

from assetpulse.functions.rules import NULL_TOKENS
from assetpulse.sources.feeds import TELEMETRY_PAYLOAD
from assetpulse.sources.reading_files import FILE_SCHEMA, csv_records, file_records, read_files

HEADER = ",".join(TELEMETRY_PAYLOAD)
LANDED = dt.datetime(2025, 3, 4)
GOOD = "2025-03-04 10:00:00,S,B,A1,X,20.5,40,101,0.5,10,NORMAL"


def landed(spark, *texts):
    return spark.createDataFrame([(n, f"f{n}", "json" if t.lstrip().startswith("{") else "csv", LANDED, t)
                                  for n, t in enumerate(texts, 1)], FILE_SCHEMA)


def test_csv_values_by_the_files_own_header(spark):
    text = ('remark,power_consumption,asset_id,timestamp\r\n'
            '"a, ""b""\r\nand c",10,A1,2025-03-04 10:00:00\r\n\r\n'
            ',NA,"A2",\r\n'
            'x,1.5 kW,A3,t\r\n'
            'cut,1\r\n'
            '"never closed,2,A4,t\r\nx,3,A5,t')
    rows = csv_records(landed(spark, text)).orderBy("record_no").collect()
    assert [(r["record_no"], r["whole"], r["asset_id"], r["power_consumption"], r["timestamp"]) for r in rows] == [
        (1, True, "A1", 10.0, "2025-03-04 10:00:00"), (2, True, "A2", None, None), (3, True, "A3", None, "t"),
        (4, False, None, 1.0, None), (5, False, None, None, None)]
    assert all(r["mismatch"] for r in rows)  # most columns are missing


def test_files_equal_plain_reading(spark, data_dir):
    files = read_files(spark, f"{data_dir}/odd")
    want = {}
    for seq, _, form, _, content in files.collect():
        if form == "csv":
            header, *records = [r for r in csv.reader(io.StringIO(content, newline="")) if r]
            values = [dict(zip(header, r)) if len(r) == len(header) else None for r in records]
        else:
            values = []
            for line in filter(str.strip, content.replace("\r\n", "\n").split("\n")):
                try:
                    values.append(json.loads(line))
                except ValueError:
                    values.append(None)
        for n, record in enumerate(values, 1):
            want[seq, n] = record and tuple(None if record.get(c) in NULL_TOKENS else record.get(c) for c in ("timestamp", "asset_id"))
    found = {(r["file_seq"], r["record_no"]): (r["timestamp"], r["asset_id"]) if r["whole"] else None
             for r in file_records(files).collect()}
    assert found == want
