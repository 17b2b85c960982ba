"""Jobs over CSV files written from the csv_exports table."""

import os

from pyspark.sql import functions as F

from carlake.operators.models import model_stats
from carlake.plans import exports, loads
from carlake.sources import csv
from carlake.sources.tables import read_cleaned, write_by_year
from carlake.operators.cleaning import conform_store
from tests.builders import stored_listings


def test_files_hold_exact_bytes(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    table = spark.read.parquet(f"{data_dir}/csv_exports.parquet")
    expected = table.select(F.sum(F.octet_length("content"))).first()[0]
    fp = exports.storage_footprint(spark, data_dir).first()
    assert fp.raw_bytes == expected and fp.cleaned_bytes > 0


def test_landed_rows_match_validation(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    table = spark.read.parquet(f"{data_dir}/csv_exports.parquet")
    checks = csv.validate_csv_contents(table)
    totals = checks.agg(F.sum("records"), F.sum("bad_records")).first()
    landed = exports.land_csv_exports(spark, data_dir)
    assert landed.count() == totals[0] - totals[1]
    paths = {r.path for r in table.select("path").collect()}
    assert {r.source_file for r in landed.select("source_file").distinct().collect()} <= paths
    assert exports.read_csv_quoted(spark, data_dir).count() == totals[0]


def test_stream_landing_equals_batch_landing(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    batch = exports.land_csv_exports(spark, data_dir)
    stream = exports.stream_land_csv_exports(spark, data_dir)
    assert stream.exceptAll(batch).count() == 0 and batch.exceptAll(stream).count() == 0


def test_refresh_merges_and_reports_and_can_be_repeated(spark, scratch_dir):
    """Made-up files, one with its columns in another order, meet a small stored table."""
    table, drop, report = (f"{scratch_dir}/{n}" for n in ("table", "drop", "report"))
    stored = [{"vin": v, "year": "2018", "price": p, "make_name": "velt", "model_name": m}
              for v, p, m in [("A", "10", "q"), ("A", "11", "q"), ("B", "20", "q"), ("C", "30", "r")]]
    write_by_year(conform_store(stored_listings(spark, stored)), table)
    names = "vin,price,year,make_name,model_name,daysonmarket,engine_type,city,engine_cylinders,engine_displacement,power,torque,description"
    files = [("a.csv", f"{names}\nA,12,2018,Velt,Q\nD,40,2019,VELT,Q\nE,,2019,Velt,Q\n"),
             ("b.csv", f"year,{names.replace(',year', '')}\n2018,F,5,Velt,S\nnone,G,5,Velt,S\n")]
    exports.write_export_files(spark.createDataFrame(files, "path string, content string"), drop)
    runs = []
    for _ in range(2):
        loads.refresh_model_report(spark, drop, table, report)
        runs.append((sorted(map(str, read_cleaned(spark, table).collect())),
                     sorted((r.model_name, r["count"], r.min_price, r.years_available, r.new_listings)
                            for r in spark.read.parquet(report).collect())))
    assert runs[0] == runs[1] and len(runs[0][0]) == 6
    assert runs[0][1] == [("q", 3, 12.0, [2018, 2019], 2), ("r", 1, 30.0, [2018], 0), ("s", 1, 5.0, [2018], 1)]


def test_refreshed_report_covers_the_whole_table(spark, sf001):
    report = exports.refresh_model_report(spark, sf001)
    merged = loads.merge_result(conform_store(spark.read.parquet(f"{sf001}/listing_store.parquet")), exports.clean_csv_exports(spark, sf001))
    columns = ["make_name", "model_name", "count", "total_years"]
    assert sorted(map(tuple, report.select(columns).collect())) == sorted(map(tuple, model_stats(merged).select(columns).collect()))
