"""CSV dialects, landing with quarantine, per-file validation and CSV loads."""

import os

import pytest

from carlake.operators.profiling import storage_footprint
from carlake.plans import loads
from carlake.sources import csv
from carlake.sources.tables import read_cleaned
from carlake.streaming import csv_landing

SAMPLE = 'id,note,n\n1,"a 17"" rim, nice\nnext line",7\n2,plain,8\n'


def write(folder, name, text, newline="\n"):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write(text.replace("\n", newline))
    return path


def test_quoted_dialect_keeps_quotes_and_line_breaks(spark, scratch_dir):
    write(scratch_dir, "a.csv", SAMPLE)
    rows = csv.read_csv_quoted(spark, scratch_dir).collect()
    assert [r.id for r in rows] == ["1", "2"]
    assert rows[0].note == 'a 17" rim, nice\nnext line'
    inferred = csv.read_csv_quoted(spark, scratch_dir, infer=True)
    assert dict(inferred.dtypes)["id"] == "int"


def test_backslash_and_plain_dialects_split_the_quoted_record(spark, scratch_dir):
    write(scratch_dir, "a.csv", SAMPLE)
    for reader in (csv.read_csv_backslash, csv.read_csv_plain):
        rows = reader(spark, scratch_dir).collect()
        assert len(rows) == 3 and rows[1].id.startswith("next line")


def test_landing_quarantines_wrong_field_counts(spark, scratch_dir):
    src = os.path.join(scratch_dir, "drop")
    write(src, "2020/01/a.csv", 'id,note,n\n1,"x, y",7\n2,short\n3,a,b,c\n4,,\n', "\r\n")
    write(src, "2020/02/b.csv", 'id,note,n\n5,"multi\nline",9')
    landed, quarantine = os.path.join(scratch_dir, "landed"), os.path.join(scratch_dir, "q")
    csv.land_csv_files(spark, src, landed, quarantine)
    got = sorted((r.id, r.note, r.n, r.source_file) for r in spark.read.parquet(landed).collect())
    assert got == [("1", "x, y", "7", "2020/01/a.csv"), ("4", None, None, "2020/01/a.csv"),
                   ("5", "multi\nline", "9", "2020/02/b.csv")]
    bad = sorted((r.source_file, r.record) for r in spark.read.parquet(quarantine).collect())
    assert [b[0] for b in bad] == ["2020/01/a.csv", "2020/01/a.csv"]


def test_columns_are_bound_by_name_in_any_order(spark, scratch_dir):
    src, landed, quarantine = (os.path.join(scratch_dir, n) for n in ("drop", "landed", "q"))
    write(src, "a.csv", 'id,note\n1,x\n2,"a\nb"\n')
    write(src, "b.csv", '"note",id\n"y, z",3\nshort\n', "\r\n")
    write(src, "c.csv", "id,note\n")
    expected = {("1", "x"), ("2", "a\nb"), ("3", "y, z"), (None, "short")}
    assert {tuple(r) for r in csv.read_csv_quoted(spark, src).collect()} == expected
    assert {tuple(r) for r in csv.read_csv_quoted(spark, src, columns=["note", "more"]).collect()} == {
        (note, None) for _, note in expected}
    csv.land_csv_files(spark, src, landed, quarantine)
    found = {(r.id, r.note, r.source_file) for r in spark.read.parquet(landed).collect()}
    assert found == {("1", "x", "a.csv"), ("2", "a\nb", "a.csv"), ("3", "y, z", "b.csv")}
    stream = [os.path.join(scratch_dir, f"stream-{n}") for n in ("landed", "q", "state")]
    csv_landing.start_csv_landing(spark, src, *stream, columns=["id", "note"]).awaitTermination()
    assert {(r.id, r.note, r.source_file) for r in csv_landing.read_landed(spark, stream[0]).collect()} == found
    assert [r.record for r in spark.read.parquet(stream[1]).collect()] == ["short"]


def test_validate_counts_records_bad_and_repeated(spark):
    # Made-up file contents for the test.
    files = spark.createDataFrame([
        ("a.csv", 'h1,h2\r\n1,"x\r\ny"\r\n1,"x\r\ny"\r\n2\r\n3,4,5\r\n'),
        ("b.csv", 'h1,h2\n1,"q""q"\n2,z'),
        ("c.csv", "h1,h2\n"),
    ], "path string, content string")
    got = {r.path: (r.records, r.bad_records, r.repeated_records)
           for r in csv.validate_csv_contents(files).collect()}
    assert got == {"a.csv": (4, 2, 1), "b.csv": (2, 0, 0), "c.csv": (0, 0, 0)}


def test_csv_load_and_storage_footprint(spark, scratch_dir):
    src = os.path.join(scratch_dir, "drop")
    header = ("vin,daysonmarket,price,year,engine_type,city,make_name,model_name,"
              "engine_cylinders,engine_displacement,power,torque,description")
    body = ('V1,5,100.0,2018,I4,"St. Town",Tarrow,"QX-40",I4,2000.0,"177 hp @ 5,750 RPM",'
            '"200 lb-ft",nice\n'
            'V1,6,90.0,2018,I4,"St. Town",Tarrow,"QX-40",I4,2000.0,177 hp,200 lb-ft,nice\n'
            'V2,7,80.0,n/a,I4,Town,Tarrow,QX,I4,2000.0,177 hp,200 lb-ft,x\n')
    write(src, "x.csv", header + "\n" + body)
    cleaned = os.path.join(scratch_dir, "cleaned")
    report = loads.load_csv_files(spark, src, cleaned)
    assert (report.years_found, report.years_loaded, report.rows_written) == (1, 1, 1)
    row = read_cleaned(spark, cleaned).first()
    assert (row.vin, row.year, row.city, row.power, row.torque) == ("V1", 2018, "st town",
                                                                   177.0, 200.0)
    fp = storage_footprint(spark, src, cleaned).first()
    assert fp.raw_bytes == len((header + "\n" + body).encode("utf-8"))
    assert fp.cleaned_bytes > 0
    assert fp.reduction_pct == pytest.approx((1 - fp.cleaned_bytes / fp.raw_bytes) * 100)
