"""Deliveries taken back out of the cleaned table, on rows made up for the tests."""

from collections import Counter
from pathlib import Path

import pytest

from carlake.operators.cleaning import clean_listings, conform_store
from carlake.operators.joins import mark_possible_matches
from carlake.plans import loads, withdrawals
from carlake.sources.tables import read_cleaned, write_by_year
from tests.builders import raw_listings, stored_listings

STORED = [("2018", "A", "1"), ("2018", "A", "2"), ("2018", "B", "3"), ("2018", None, "4"), ("2018", None, "4"), ("2019", "C", "5"),
          ("2021", "E", "6")]
FAULTY = [("2018", "A", "10"), (" 2018", None, "11"), ("2019", "C", "12"), ("2020", "D", "13"), ("n/a", "B", "14")]
OTHERS = [("2019", "C", "20"), ("2018", "G", "21")]


def rows(*groups):
    return [{"year": y, "vin": v, "price": p, "description": "d" * int(p)} for group in groups for y, v, p in group]


def table(spark, path):
    return Counter((r.year, r.vin, r.price) for r in read_cleaned(spark, path).collect())


@pytest.mark.parametrize("others", [OTHERS, []])
def test_the_table_is_as_if_the_faulty_rows_had_never_come(spark, scratch_dir, others):
    path, expected, kept = (f"{scratch_dir}/{n}" for n in ("table", "expected", "kept"))
    for p in (path, expected):
        write_by_year(conform_store(stored_listings(spark, rows(STORED))), p)
    faulty, good = raw_listings(spark, rows(FAULTY)), raw_listings(spark, rows(others))
    both = good.union(faulty)
    withdrawals.keep_replaced_rows(both, path, kept)
    loads.merge_listings(clean_listings(both), path)
    assert table(spark, path)[2020, "D", "13"] == 1
    loads.merge_listings(clean_listings(good), expected)
    for _ in range(2):
        withdrawals.withdraw_listings(faulty, good, kept, path)
        assert table(spark, path) == table(spark, expected)
    assert table(spark, path)[2018, None, "4"] == 2 and (2020, "D", "13") not in table(spark, path)


def test_withdrawing_nothing_changes_nothing(spark, scratch_dir):
    path, kept = f"{scratch_dir}/table", f"{scratch_dir}/kept"
    write_by_year(conform_store(stored_listings(spark, rows(STORED))), path)
    before, nothing = table(spark, path), raw_listings(spark, [])
    withdrawals.keep_replaced_rows(nothing, path, kept)
    withdrawals.withdraw_listings(nothing, nothing, kept, path)
    assert table(spark, path) == before


def test_only_years_with_something_to_undo_are_written(spark, scratch_dir):
    path, kept = f"{scratch_dir}/table", f"{scratch_dir}/kept"
    write_by_year(conform_store(stored_listings(spark, rows(STORED))), path)
    faulty, good = raw_listings(spark, rows([("2018", "A", "10")])), raw_listings(spark, rows([("2019", "C", "20"), ("2021", "E", "6")]))
    withdrawals.keep_replaced_rows(good.union(faulty), path, kept)
    loads.merge_listings(clean_listings(good.union(faulty)), path)

    def files():
        return {f for f in Path(path).glob("year=*/*.parquet")}

    merged = files()
    withdrawals.withdraw_listings(faulty, good, kept, path)
    once = files()
    assert {f.parent.name for f in merged ^ once} == {"year=2018"}
    withdrawals.withdraw_listings(faulty, good, kept, path)
    assert files() == once


def test_the_table_is_read_once_to_compare_and_once_to_write(spark, scratch_dir, monkeypatch):
    path, kept = f"{scratch_dir}/table", f"{scratch_dir}/kept"
    write_by_year(conform_store(stored_listings(spark, rows(STORED))), path)
    faulty, good = raw_listings(spark, rows(FAULTY)), raw_listings(spark, rows(OTHERS))
    withdrawals.keep_replaced_rows(good.union(faulty), path, kept)
    loads.merge_listings(clean_listings(good.union(faulty)), path)
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    for name in ("read_cleaned", "read_cleaned_years"):
        def counted(*args, reader=getattr(withdrawals, name)):
            stored = reader(*args)
            return stored.mapInArrow(count, stored.schema)
        monkeypatch.setattr(withdrawals, name, counted)
    merged = table(spark, path).total()
    withdrawals.withdraw_listings(faulty, good, kept, path)
    assert merged < read.value <= 2 * merged


def test_a_year_of_withdrawn_rows_alone_is_empty_afterwards(spark, scratch_dir):
    path, kept = f"{scratch_dir}/table", f"{scratch_dir}/kept"
    write_by_year(conform_store(stored_listings(spark, rows(STORED))), path)
    before, faulty, nothing = table(spark, path), raw_listings(spark, rows([("2020", None, "1"), ("2022", "D", "2")])), raw_listings(spark, [])
    withdrawals.keep_replaced_rows(faulty, path, kept)
    loads.merge_listings(clean_listings(faulty), path)
    assert table(spark, path) != before
    withdrawals.withdraw_listings(faulty, nothing, kept, path)
    assert table(spark, path) == before


def test_no_row_with_a_key_is_taken_for_one_without(spark):
    keys = spark.range(3000).selectExpr("cast(id % 7 AS int) AS year", "if(id % 5 = 0, null, cast(id AS string)) AS vin")
    table = keys.selectExpr("*", "true AS held").union(
        spark.range(3000, 9000).selectExpr("cast(id % 7 AS int)", "cast(id AS string)", "false"))
    found = Counter((r.held, r.possible) for r in mark_possible_matches(table, ["year", "vin"], keys).collect())
    assert found[True, True] == 3000 and found[False, True] + found[False, False] == 6000
    assert found[False, True] < 60
