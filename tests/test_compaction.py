"""Compaction of a small stored table, also after a replacement that broke off."""

import shutil
from collections import Counter

import pytest

from carlake.plans import compaction, jobs
from tests.builders import stored_listings


@pytest.fixture()
def table(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    for load in range(4):
        rows = [{"vin": f"{load}-{i % 7}", "year": y, "price": "5", "description": "x"} for i in range(20)
                for y in ("2018", "2019", "2019.0", "n/a")[:load + 1]]
        stored_listings(spark, rows).write.mode("append").partitionBy("year").parquet(path)
    return path


def contents(spark, path):
    return Counter(map(str, compaction.read_stored(spark, path).collect()))


def files(spark, path):
    return {r.year: r.files for r in compaction.file_counts(spark, path).collect()}


def test_each_small_year_gets_one_file_and_keeps_its_rows(spark, table):
    before, many = contents(spark, table), files(spark, table)
    assert set(many) == {"2018", "2019", "2019.0", "n/a"} and many["2018"] >= 4
    for _ in range(2):
        compaction.compact_table(spark, table)
        assert contents(spark, table) == before and set(files(spark, table).values()) == {1}


def test_large_years_keep_several_files(spark, table):
    size = max(r.bytes for r in compaction.file_counts(spark, table).collect())
    before = contents(spark, table)
    compaction.compact_table(spark, table, file_bytes=size // 2)
    assert contents(spark, table) == before and 1 <= files(spark, table)["2018"] <= 3


def test_years_lost_in_a_broken_replacement_come_back(spark, table, monkeypatch):
    before = contents(spark, table)
    write, calls = compaction._write, []

    def fail_second(rows, years, path, mode):
        calls.append(path)
        if len(calls) == 2:
            shutil.rmtree(f"{table}/year=2018")  # the old files are gone, the new ones not in place
            raise RuntimeError("lost connection")
        write(rows, years, path, mode)

    monkeypatch.setattr(compaction, "_write", fail_second)
    with pytest.raises(RuntimeError):
        compaction.compact_table(spark, table)
    assert contents(spark, table) != before
    monkeypatch.setattr(compaction, "_write", write)
    compaction.compact_table(spark, table)
    assert contents(spark, table) == before and set(files(spark, table).values()) == {1}


def test_report_over_the_stored_table(spark, sf001):
    rows = jobs.compact_listing_table(spark, sf001).collect()
    stored = Counter(r.year for r in spark.read.parquet(f"{sf001}/listing_store.parquet").select("year").collect())
    assert {r.year: r.rows for r in rows} == stored
    assert all(r.files_after == 1 <= r.files_before for r in rows) and max(r.files_before for r in rows) >= 4
