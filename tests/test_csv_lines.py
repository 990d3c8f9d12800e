"""Raw CSV line parsing against hand-made files with every kind of dirt."""

from __future__ import annotations

import os

from tripmill.schema import GREEN, YELLOW
from tripmill.sources import csv_lines
from tripmill.sources.incremental import FileIngest

Y_HEADER = ",".join(YELLOW.columns)
G_HEADER = ",".join(c.upper() for c in GREEN.columns)
Y_ROW = '2,2021-01-05 10:00:00,2021-01-05 10:10:00,"1,5",1.00,1,N,10,20,1,5,0,0.5,1.00,0,0.3,"7.00",2.5'
G_ROW = "2,2021-01-06 10:00:00,2021-01-06 10:10:00,N,1,41,42,1,2.00,9,0,0.5,,0,,0.3,11.30,1,1,0"

FILES = {
    "yellow_a.csv": [Y_HEADER, Y_ROW, "", Y_ROW, "1,2021-01-05 11:00:00", Y_ROW + ",x,y"],
    "green_b.csv": [G_HEADER, G_ROW, '"",2021-01-06 10:00:00'],
    "odd_c.csv": ["a,b", "1,2"],
}


def lines_frame(spark, files=FILES):
    rows, line_id = [], 0
    for name, lines in files.items():
        for no, text in enumerate(lines, start=1):
            line_id += 1
            rows.append((line_id, name, no, text))
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string")


def test_split_fields(spark):
    df = spark.createDataFrame([('a,"1,5",,"",b',), (",",), ("x",)], "line string")
    got = [r.f for r in df.select(csv_lines.split_fields(df.line).alias("f")).collect()]
    assert got == [["a", "1,5", None, None, "b"], [None, None], ["x"]]


def test_layout_audit(spark):
    audit = {r.file_name: r for r in csv_lines.layout_audit(lines_frame(spark)).collect()}
    a = audit["yellow_a.csv"]
    assert (a.layout, a.data_rows, a.blank_lines, a.short_rows, a.long_rows) == ("yellow", 4, 1, 1, 1)
    b = audit["green_b.csv"]
    assert (b.layout, b.data_rows, b.short_rows) == ("green", 2, 1)
    assert audit["odd_c.csv"].layout == "unknown"


def test_long_form_has_one_row_per_header_name(spark):
    long = csv_lines.parse_long(lines_frame(spark))
    per_record = long.groupBy("file_name", "line_no").count().collect()
    widths = {"yellow_a.csv": 18, "green_b.csv": 20, "odd_c.csv": 2}
    assert all(r["count"] == widths[r.file_name] for r in per_record)
    pc = long.where("file_name = 'yellow_a.csv' AND line_no = 2 AND column_name = 'passenger_count'").first()
    assert pc.value == "1,5"


def test_malformed_lines(spark):
    bad = sorted((r.file_name, r.line_no, r.field_count, r.expected_count)
                 for r in csv_lines.malformed_lines(lines_frame(spark)).collect())
    assert bad == [("green_b.csv", 3, 2, 20), ("yellow_a.csv", 5, 2, 18), ("yellow_a.csv", 6, 20, 18)]


def test_conform_lines(spark):
    rows = {(r.file_name, r.line_no): r for r in csv_lines.conform_lines(lines_frame(spark)).collect()}
    assert ("odd_c.csv", 2) not in rows
    y = rows[("yellow_a.csv", 2)]
    assert (y.VendorId, y.PassengerCount, y.TotalAmount, y.PickUpDateTime) == ("2", "1,5", "7.00", "2021-01-05 10:00:00")
    g = rows[("green_b.csv", 2)]
    assert (g.PickUpLocationId, g.TipAmount, g.TotalAmount) == ("41", None, "11.30")
    short = rows[("yellow_a.csv", 5)]
    assert short.DropOffDateTime is None and short.TotalAmount is None
    assert rows[("green_b.csv", 3)].VendorId is None


def test_incremental_ingest_exactly_once(spark, workdir):
    ingest = FileIngest(spark, os.path.join(workdir, "ingest"))
    first = {k: v for k, v in FILES.items() if k.startswith("yellow")}
    ingest.run(lines_frame(spark, first))
    ingest.stage(lines_frame(spark))
    ingest.run(lines_frame(spark))
    ingest.run(lines_frame(spark))
    got = sorted(ingest.read().collect())
    expected = sorted(csv_lines.conform_lines(lines_frame(spark)).collect())
    assert got == expected
