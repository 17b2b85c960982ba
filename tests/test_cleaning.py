"""Cleaning and de-duplication of raw listings."""

from datetime import datetime

from pyspark.sql import functions as F

from carlake.operators.cleaning import (
    clean_listings,
    conform_store,
    dedupe_by_key,
    standardize_listing_fields,
)
from carlake.schema import CLEANED_SCHEMA
from tests.builders import raw_listings, stored_listings


def test_dedupe_per_year_keeps_null_vins_as_one_key(spark):
    raw = raw_listings(spark, [
        {"vin": "A", "year": "2018", "daysonmarket": "10"},
        {"vin": "A", "year": "2018", "daysonmarket": "20"},
        {"vin": "A", "year": "2019", "daysonmarket": "30"},
        {"vin": None, "year": "2018", "daysonmarket": "40"},
        {"vin": None, "year": "2018", "daysonmarket": "50"},
        {"vin": "B", "year": None, "daysonmarket": "60"},
        {"vin": "C", "year": "n/a", "daysonmarket": "70"},
        {"vin": "D", "year": " 2020", "daysonmarket": "-1"},
    ])
    out = clean_listings(raw)
    keys = sorted((r.year, r.vin or "") for r in out.select("year", "vin").collect())
    assert keys == [(2018, ""), (2018, "A"), (2019, "A"), (2020, "D")]
    assert out.schema == CLEANED_SCHEMA


def test_survivor_is_the_latest_landing(spark):
    raw = raw_listings(spark, [
        {"vin": "A", "year": "2018", "price": "900.0", "ingested_at": datetime(2020, 5, 1)},
        {"vin": "A", "year": "2018", "price": "800.0", "ingested_at": datetime(2020, 6, 1)},
        {"vin": "A", "year": "2018", "price": "950.0", "ingested_at": datetime(2020, 4, 1)},
    ])
    assert [r.price for r in clean_listings(raw).collect()] == ["800.0"]


def test_every_output_row_is_the_cleaned_form_of_an_input_row(spark, sf01):
    raw = spark.read.parquet(f"{sf01}/car_listings.parquet")
    cleaned = clean_listings(raw)
    std = (standardize_listing_fields(raw)
           .join(raw.select("listing_id", "ingested_at", "daysonmarket", "price",
                            "engine_type"), ["listing_id", "ingested_at"])
           .withColumn("year", F.regexp_extract("year", r"^\s*([+-]?[0-9]+)\s*\z", 1)
                       .try_cast("int"))
           .withColumn("daysonmarket", F.regexp_extract(
               "daysonmarket", r"^\s*([+-]?[0-9]+)\s*\z", 1).try_cast("int"))
           .select(*cleaned.columns).distinct())
    assert cleaned.exceptAll(std).count() == 0
    dup = cleaned.groupBy("year", "vin").count().where("count > 1").count()
    assert dup == 0
    expected_keys = (raw.select(F.regexp_extract("year", r"^\s*([+-]?[0-9]+)\s*\z", 1)
                                .try_cast("int").alias("y"), "vin")
                        .where("y is not null").distinct().count())
    assert cleaned.count() == expected_keys


def test_make_filter_is_case_sensitive_like(spark):
    raw = raw_listings(spark, [
        {"vin": "1", "year": "2018", "make_name": "Tarrow"},
        {"vin": "2", "year": "2018", "make_name": "tarrow"},
        {"vin": "3", "year": "2018", "make_name": "ATarX"},
        {"vin": "4", "year": "2018", "make_name": None},
        {"vin": "5", "year": "2018", "make_name": "T-r"},
    ])
    got = sorted(r.vin for r in clean_listings(raw, make="Tar").collect())
    assert got == ["1", "3"]
    assert sorted(r.vin for r in clean_listings(raw, make="T_r").collect()) == ["1", "3", "5"]


def test_year_chunk_without_rows_has_the_cleaned_schema(spark):
    raw = raw_listings(spark, [{"vin": "1", "year": "2018"}])
    out = clean_listings(raw, years=[1990])
    assert out.count() == 0 and out.schema == CLEANED_SCHEMA


def test_dedupe_store_keeps_single_rows_unchanged(spark):
    store = stored_listings(spark, [
        {"vin": "A", "year": "2018", "price": "1"},
        {"vin": "A", "year": "2018", "price": "2"},
        {"vin": "A", "year": " 2018", "price": "3"},
        {"vin": None, "year": "2018", "price": "4"},
        {"vin": None, "year": "2018", "price": "5"},
    ])
    out = dedupe_by_key(store, ["year", "vin"])
    rows = sorted((r.year, r.vin or "", r.price) for r in out.collect())
    assert [(y, v) for y, v, _ in rows] == [(" 2018", "A"), ("2018", ""), ("2018", "A")]
    assert out.exceptAll(store).count() == 0


def test_conform_store_parses_year_and_days(spark):
    store = stored_listings(spark, [
        {"vin": "A", "year": "2018", "daysonmarket": "12"},
        {"vin": "B", "year": "True", "daysonmarket": "3"},
        {"vin": "C", "year": "2019.0"},
        {"vin": "D", "year": " 2017", "daysonmarket": "x"},
    ])
    rows = sorted((r.vin, r.year, r.daysonmarket) for r in conform_store(store).collect())
    assert rows == [("A", 2018, 12), ("D", 2017, None)]
