"""Load jobs: writes partitioned by year, reruns, reloads, resumes and merges."""

import math
import os

from pyspark.sql import functions as F

from carlake.operators.cleaning import clean_listings, conform_store
from carlake.operators.quality import ingest_summary
from carlake.plans import loads
from carlake.schema import CLEANING_INPUT_COLUMNS
from carlake.sources.tables import read_cleaned, write_by_year
from tests.builders import raw_listings


def _key(value):
    if value is None:
        return "~null"
    if isinstance(value, float) and math.isnan(value):
        return "~nan"
    return value


def rows_of(df):
    return sorted((tuple(_key(v) for v in r) for r in df.collect()), key=repr)


def table_rows(spark, path):
    return rows_of(read_cleaned(spark, path))


def test_full_load_is_partitioned_and_rerun_safe(spark, sf001, scratch_dir):
    raw = spark.read.parquet(f"{sf001}/car_listings.parquet")
    path = os.path.join(scratch_dir, "cleaned")
    report = loads.load_listings(raw, path)
    first = table_rows(spark, path)
    summary = ingest_summary(raw).first()
    assert (report.years_found, report.years_loaded, report.rows_written) == \
        (summary.years_found, summary.years_loaded, summary.rows_written)
    assert len(first) == report.rows_written
    assert all(d.startswith("year=") for d in os.listdir(path) if not d.startswith(("_", ".")))
    loads.load_listings(raw, path)
    assert table_rows(spark, path) == first
    assert [tuple(r) for r in loads.load_reports(spark, path).collect()] == [tuple(summary)] * 2


def test_year_load_replaces_only_that_year(spark, sf001, scratch_dir):
    raw = spark.read.parquet(f"{sf001}/car_listings.parquet")
    path = os.path.join(scratch_dir, "cleaned")
    loads.load_listings(raw, path)
    before = read_cleaned(spark, path)
    other_years = rows_of(before.where("year != 2018"))
    loads.load_listings(raw, path, years=[2018])
    after = read_cleaned(spark, path)
    assert rows_of(after.where("year != 2018")) == other_years
    expected = clean_listings(raw).where("year = 2018")
    assert after.where("year = 2018").exceptAll(expected).count() == 0
    assert expected.exceptAll(after.where("year = 2018")).count() == 0


def test_make_load_appends(spark, scratch_dir):
    raw = raw_listings(spark, [
        {"vin": "1", "year": "2018", "make_name": "Tarrow"},
        {"vin": "2", "year": "2018", "make_name": "Velt-Orra"},
    ])
    path = os.path.join(scratch_dir, "cleaned")
    loads.load_listings(raw.where("vin = '2'"), path)
    report = loads.load_listings(raw, path, make="Tar")
    assert report.rows_written == 1 and report.years_loaded == 1
    assert sorted(r.vin for r in read_cleaned(spark, path).collect()) == ["1", "2"]


def test_reload_years_twice_equals_once(spark, sf001, scratch_dir):
    raw = spark.read.parquet(f"{sf001}/car_listings.parquet")
    store = conform_store(spark.read.parquet(f"{sf001}/listing_store.parquet"))
    path = os.path.join(scratch_dir, "cleaned")
    write_by_year(store, path)
    loads.reload_years(raw, path, [2018, 2019])
    once = table_rows(spark, path)
    loads.reload_years(raw, path, [2018, 2019])
    assert table_rows(spark, path) == once
    kept = store.where(~F.col("year").isin(2018, 2019))
    fresh = clean_listings(raw, years=[2018, 2019])
    expected = rows_of(kept.unionByName(fresh))
    assert once == expected


def test_resume_loads_missing_years_only(spark, scratch_dir):
    raw = raw_listings(spark, [
        {"vin": "1", "year": "2018"}, {"vin": "2", "year": "2019"},
        {"vin": "3", "year": "2020"}, {"vin": "3", "year": "2020"},
    ])
    path = os.path.join(scratch_dir, "cleaned")
    loads.load_listings(raw.where("year = '2018'"), path)
    appended = loads.resume_load(raw, path)
    assert sorted(r.year for r in appended.collect()) == [2019, 2020]
    assert sorted(r.vin for r in read_cleaned(spark, path).collect()) == ["1", "2", "3"]
    assert loads.resume_load(raw, path).count() == 0


def test_merge_replaces_keys_and_is_idempotent(spark, scratch_dir):
    path = os.path.join(scratch_dir, "cleaned")
    target = raw_listings(spark, [
        {"vin": "A", "year": "2018", "price": "1"},
        {"vin": None, "year": "2018", "price": "2"},
        {"vin": "B", "year": "2018", "price": "3"},
        {"vin": "C", "year": "2017", "price": "4"},
    ])
    cleaned_target = clean_listings(target)
    dup = cleaned_target.where("vin = 'B'")
    write_by_year(cleaned_target.unionByName(dup), path)
    source = clean_listings(raw_listings(spark, [
        {"vin": "A", "year": "2018", "price": "10"},
        {"vin": None, "year": "2018", "price": "20"},
        {"vin": "D", "year": "2018", "price": "30"},
        {"vin": "C", "year": "2019", "price": "40"},
    ]))
    loads.merge_listings(source, path)
    got = sorted((r.year, r.vin or "", r.price) for r in read_cleaned(spark, path).collect())
    assert got == [(2017, "C", "4"), (2018, "", "20"), (2018, "A", "10"), (2018, "B", "3"),
                   (2018, "B", "3"), (2018, "D", "30"), (2019, "C", "40")]
    loads.merge_listings(source, path)
    again = sorted((r.year, r.vin or "", r.price) for r in read_cleaned(spark, path).collect())
    assert again == got


def test_merge_reads_only_the_years_of_the_source(spark, scratch_dir):
    path = os.path.join(scratch_dir, "table")
    rows = [{"vin": f"V{i}", "year": y, "price": "1"} for i, y in enumerate(["2017", "2018", "2018"])]
    write_by_year(clean_listings(raw_listings(spark, rows)), path)
    # Made up for the test: no reader gets through a file like this.
    with open(os.path.join(path, "year=2017", "part-unreadable.parquet"), "w") as f:
        f.write("no table at all")
    loads.merge_listings(clean_listings(raw_listings(spark, [{"vin": "V1", "year": "2018", "price": "2"}])), path)
    assert sorted((r.vin, r.price) for r in read_cleaned(spark, path).where("year = 2018").collect()) == [("V1", "2"), ("V2", "1")]


def test_merging_nothing_changes_nothing(spark, scratch_dir):
    path = os.path.join(scratch_dir, "table")
    write_by_year(clean_listings(raw_listings(spark, [{"vin": None, "year": "2017"}])), path)
    loads.merge_listings(clean_listings(raw_listings(spark, [{"vin": "A", "year": "n/a"}])), path)
    assert [(r.vin, r.year) for r in read_cleaned(spark, path).collect()] == [(None, 2017)]


def test_stages_are_removed_and_foreign_folders_refused(spark, scratch_dir):
    import glob

    import pytest

    from carlake.plans.workspace import remove_run_dir, shared_dir

    src = os.path.join(scratch_dir, "drop")
    os.makedirs(src)
    with open(os.path.join(src, "x.csv"), "w") as f:
        f.write(",".join(CLEANING_INPUT_COLUMNS) + "\n")
        f.write(",".join("2018" if c == "year" else "x" for c in CLEANING_INPUT_COLUMNS) + "\n")
    loads.load_csv_files(spark, src, os.path.join(scratch_dir, "cleaned"))
    root = shared_dir(spark).replace("file:", "")
    assert glob.glob(os.path.join(root, "carlake", "csv-parsed-*")) == []
    with pytest.raises(ValueError):
        remove_run_dir(spark, src)
    assert os.path.exists(os.path.join(src, "x.csv"))


def test_reloaded_year_without_rows_is_empty_afterwards(spark, scratch_dir):
    path = os.path.join(scratch_dir, "table")
    rows = [{"vin": f"V{i}", "year": y, "make_name": "Velt"} for i, y in enumerate(["2017", "2018", "2018"])]
    loads.load_listings(raw_listings(spark, rows), path)
    loads.reload_years(raw_listings(spark, rows[:1]), path, [2018])
    assert [(r.vin, int(r.year)) for r in read_cleaned(spark, path).collect()] == [("V0", 2017)]
