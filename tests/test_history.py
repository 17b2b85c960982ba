"""Listing price changes, dealer inventory and registry coverage on built rows."""

from datetime import datetime

from carlake.operators import history
from tests.builders import raw_listings


def test_price_changes_use_first_and_last_landing(spark):
    raw = raw_listings(spark, [
        {"listing_id": "7", "vin": "A", "price": "900.0", "daysonmarket": "10",
         "ingested_at": datetime(2020, 5, 1)},
        {"listing_id": "7", "vin": "A", "price": "900.0", "daysonmarket": "10",
         "ingested_at": datetime(2020, 5, 1)},
        {"listing_id": "7", "vin": "A", "price": "call", "daysonmarket": "15",
         "ingested_at": datetime(2020, 5, 6)},
        {"listing_id": "7", "vin": "A", "price": "850.0", "daysonmarket": "20",
         "ingested_at": datetime(2020, 5, 11)},
        {"listing_id": "8", "vin": "B", "price": "1.0", "ingested_at": datetime(2020, 5, 1)},
    ])
    rows = history.listing_price_changes(raw).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.landings, r.first_price, r.last_price, r.price_change) == (3, 900.0, 850.0, -50.0)
    assert (r.first_daysonmarket, r.last_daysonmarket) == (10, 20)


def test_dealer_inventory_counts_distinct_things(spark):
    raw = raw_listings(spark, [
        {"sp_id": "1", "sp_name": "Lot", "listing_id": "a", "vin": "V1", "make_name": "Tarrow",
         "price": "10.0"},
        {"sp_id": "1", "sp_name": "Lot", "listing_id": "a", "vin": "V1", "make_name": "TARROW",
         "price": "20.0"},
        {"sp_id": "1", "sp_name": "Lot", "listing_id": "b", "vin": "V2", "make_name": "Ardent",
         "price": "$5"},
        {"sp_id": None, "listing_id": "c", "vin": "V3"},
    ])
    (r,) = history.dealer_inventory(raw).collect()
    assert (r.sp_id, r.rows, r.listings, r.vehicles, r.makes, r.avg_price) == \
        ("1", 3, 2, 2, 2, 15.0)


def test_registry_coverage_statuses(spark):
    raw = raw_listings(spark, [{"make_name": "Velt-Orra"}, {"make_name": "Nowhere"},
                               {"make_name": None}])
    makes = spark.createDataFrame(
        [(1, "Velt Orra"), (2, "VeltOrra"), (3, "Vantor")], "make_id long, make_name string")
    got = {r.make_name: (r.listings, r.registry_entries, r.status)
           for r in history.make_registry_coverage(raw, makes).collect()}
    assert got == {"veltorra": (1, 1, "both"), "nowhere": (1, 0, "listed_only"),
                   "velt orra": (0, 1, "registered_only"), "vantor": (0, 1, "registered_only")}


def test_late_listings_per_landing_month(spark):
    raw = raw_listings(spark, [
        {"listed_date": "2020-03-01", "ingested_at": datetime(2020, 3, 5)},
        {"listed_date": "2018-03-01", "ingested_at": datetime(2020, 3, 9)},
        {"listed_date": "n/a", "ingested_at": datetime(2020, 3, 20)},
        {"listed_date": "2019-04-01", "ingested_at": datetime(2020, 4, 2)},
    ])
    got = {r.landing_month.month: (r.rows, r.late_rows, r.undated_rows, r.late_share)
           for r in history.late_listings(raw).collect()}
    assert got == {3: (3, 1, 1, 1 / 3), 4: (1, 1, 0, 1.0)}
