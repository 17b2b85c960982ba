"""Quality reports on small listings with the expected rows worked out by hand."""

from datetime import datetime

from carlake.operators import models, quality
from tests.builders import raw_listings, stored_listings


def test_vins_under_several_years(spark):
    raw = raw_listings(spark, [
        {"vin": "A", "year": "2019"}, {"vin": "A", "year": "2018"}, {"vin": "A", "year": "2018"},
        {"vin": "B", "year": "2018"}, {"vin": "B", "year": "2018"}, {"vin": "B", "year": "n/a"},
        {"vin": "C", "year": None}, {"vin": "C", "year": "2020"},
        {"vin": None, "year": "2018"}, {"vin": None, "year": "2019"}])
    got = [(r.vin, r.years, r.rows) for r in quality.cross_year_vins(raw).collect()]
    assert got == [("A", [2018, 2019], 3)]


def test_repeated_vins_with_their_listings_and_exact_repeats(spark):
    landed = datetime(2021, 5, 1)
    same = {"vin": "A", "year": "2018", "listing_id": "7", "ingested_at": landed}
    raw = raw_listings(spark, [
        same, same, same | {"price": "5"}, same | {"listing_id": "8"},
        {"vin": "B", "year": "2018"}, {"vin": "B", "year": "2019"},
        {"vin": None, "year": "2018"}, {"vin": None, "year": "2018"},
        {"vin": "C", "year": "n/a"}, {"vin": "C", "year": "n/a"}])
    got = [tuple(r) for r in quality.duplicate_vin_report(raw).collect()]
    assert got == [(2018, "A", 4, 2, 1)]


def test_make_names_with_several_spellings(spark):
    raw = raw_listings(spark, [{"make_name": m} for m in ("Tarrow", "TARROW", "Tarrow", "Quell", "Quell", None)])
    got = [(r.make_name, r.spellings, r.rows) for r in quality.make_name_variants(raw).collect()]
    assert got == [("tarrow", ["TARROW", "Tarrow"], 3)]


def test_valid_makes(spark):
    names = ["quell", "land tarrow", "quell-tarrow", "Quell", "quell  tarrow", " quell", "quell7", "", None]
    store = stored_listings(spark, [{"vin": str(i), "make_name": m} for i, m in enumerate(names)])
    assert sorted(r.vin for r in models.valid_make_listings(store).collect()) == ["0", "1", "2"]
