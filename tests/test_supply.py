"""Cars on offer per day, on rows made up for the tests."""

import random
from collections import Counter
from datetime import date, datetime, timedelta

from carlake.operators import supply
from tests.builders import raw_listings


def row(listing, day, vin=None, make="Velt", listed=None):
    return {"listing_id": listing, "vin": vin, "make_name": make, "listed_date": listed,
            "ingested_at": datetime(2020, 1, 1, 23, 59) + timedelta(days=day - 1)}


def found(spark, rows):
    return {(r.day.isoformat(), r.make_name): (r.cars, r.arrived, r.departing)
            for r in supply.daily_market_supply(raw_listings(spark, rows)).collect()}


def test_a_car_that_is_listed_again_without_a_day_between_stays_on_offer(spark):
    rows = [row("a", 1, "V"), row("a", 2, "V"), row("b", 3, "V"), row("b", 3, "V"), row("c", 5, "V")]
    assert found(spark, rows) == {("2020-01-01", "velt"): (1, 1, 0), ("2020-01-02", "velt"): (1, 0, 0),
                                  ("2020-01-03", "velt"): (1, 0, 1), ("2020-01-05", "velt"): (1, 1, 1)}


def test_the_latest_landing_names_the_car_and_only_real_dates_count(spark):
    rows = [row("a", 3, "V", "Other", "2019-12-31"), row("a", 4, None, "VELT"), row("b", 3, None, None),
            row("c", 4, listed="2020-02-30"), row("d", 4, listed="2020-1-1"), row("e", 4, listed="2021-01-01")]
    assert found(spark, rows) == {("2019-12-31", "velt"): (1, 1, 0), ("2020-01-01", "velt"): (1, 0, 0), ("2020-01-02", "velt"): (1, 0, 0),
                                  ("2020-01-03", "velt"): (1, 0, 0), ("2020-01-04", "velt"): (4, 3, 4)}
    assert found(spark, []) == {}


def test_supply_as_by_listing_every_day(spark):
    rng = random.Random(2)
    rows = []
    for i in range(150):
        vin, make, start = rng.choice([None, "V1", "V2", f"W{i}"]), rng.choice("AB"), rng.randrange(1, 90)
        rows += [row(f"l{i}", start + d, vin, make) for d in range(0, rng.randrange(1, 30), 4)]
    days = {}
    for r in rows:
        days.setdefault((r["listing_id"], r["vin"] or r["listing_id"], r["make_name"].lower()), []).append(r["ingested_at"].date())
    offers = {(make, car, min(seen) + timedelta(days=d)) for (_, car, make), seen in days.items()
              for d in range((max(seen) - min(seen)).days + 1)}
    day = timedelta(days=1)
    cars = Counter((d.isoformat(), m) for m, c, d in offers)
    arrived = Counter((d.isoformat(), m) for m, c, d in offers if (m, c, d - day) not in offers)
    departing = Counter((d.isoformat(), m) for m, c, d in offers if (m, c, d + day) not in offers)
    rng.shuffle(rows)
    assert found(spark, rows) == {k: (n, arrived[k], departing[k]) for k, n in cars.items()}
    assert isinstance(supply.daily_market_supply(raw_listings(spark, rows)).first().day, date)
