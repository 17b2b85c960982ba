"""Makes and years against VINs, on rows made up for the tests."""

from datetime import datetime

from carlake.operators.vin_checks import verify_listings_by_vin
from tests.builders import raw_listings


def vin(maker, year, serial):
    return f"{maker}000000{year}{serial:07}"


def findings(spark, rows):
    return {r.listing_id: (r.vin_make, r.make_finding, r.vin_year, r.year_finding)
            for r in verify_listings_by_vin(raw_listings(spark, rows)).collect()}


def test_the_value_of_most_listings_decides(spark):
    rows = [{"listing_id": str(i), "vin": vin("AAA", "J", i), "make_name": " Velt", "year": "2018"} for i in range(3)]
    rows += [{"listing_id": "case", "vin": vin("AAA", "J", 4), "make_name": "VELT\t", "year": "1988"},
             {"listing_id": "none", "vin": vin("AAA", "J", 5), "year": "2018.0"},
             {"listing_id": "other", "vin": vin("AAA", "J", 6), "make_name": "Orra", "year": "2019"},
             {"listing_id": "short", "vin": "AAA", "make_name": "Orra"}]
    assert findings(spark, rows) == {"none": ("velt", "missing", 2018, "missing"), "other": ("velt", "wrong", 2018, "wrong")}


def test_ties_copies_and_codes_that_nothing_explains(spark):
    copy = {"listing_id": "b", "vin": vin("AAA", "K", 1), "make_name": "b", "year": "2020", "ingested_at": datetime(2020, 1, 1)}
    rows = [copy, copy, copy, {"listing_id": "a", "vin": vin("AAA", "K", 2), "make_name": "a", "year": "2019"},
            {"listing_id": "unknown", "vin": vin("aaa", "k", 3)}]
    assert findings(spark, rows) == {"b": ("a", "wrong", 2019, "wrong"), "unknown": (None, "missing", None, "missing")}
