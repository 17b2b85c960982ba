"""Versions of listings from deliveries in any order, on rows made up for the tests."""

import random
from datetime import datetime, timedelta
from itertools import groupby

import pytest

from carlake.plans import listing_history as history
from tests.builders import raw_listings


def versions(rows):
    seen = {}
    for r in rows:
        seen.setdefault(r["listing_id"], {})[r["ingested_at"]] = (r["price"], r["mileage"], r["sp_id"])
    found = set()
    for listing, sightings in seen.items():
        runs = [(values, [t for t, _ in run]) for values, run in groupby(sorted(sightings.items(), key=lambda s: s[0]), key=lambda s: s[1])]
        ends = [times[0] for _, times in runs[1:]] + [None]
        found |= {(listing, i, *values, times[0], end, len(times)) for i, ((values, times), end) in enumerate(zip(runs, ends), 1)}
    return found


@pytest.mark.parametrize("order", ["forward", "backward", "mixed"])
def test_any_deliveries_give_the_history_of_all_rows(spark, scratch_dir, order):
    rng = random.Random(3)
    rows = [{"listing_id": str(rng.randrange(7)), "price": rng.choice([None, "1", "1.0"]), "mileage": rng.choice([None, "5"]),
             "sp_id": rng.choice(["d", "d", "e"]), "ingested_at": datetime(2020, 1, 1) + timedelta(hours=i)} for i in range(80)]
    rows += rows[:10]  # copies
    rows.sort(key=lambda r: r["ingested_at"], reverse=order == "backward")
    if order == "mixed":
        rng.shuffle(rows)
    path, given = f"{scratch_dir}/history", []
    history.start_listing_history(raw_listings(spark, rows[:30]), path)
    for part in (rows[:30], rows[30:33], [], rows[33:], rows[20:40]):  # some of them a second time
        history.extend_listing_history(raw_listings(spark, part), path)
        given = given + part
        found = [tuple(r) for r in history.read_listing_history(spark, path).collect()]
        assert len(found) == len(set(found)) and set(found) == versions(given)


def test_a_history_may_start_empty(spark, scratch_dir):
    path = f"{scratch_dir}/history"
    history.start_listing_history(raw_listings(spark, []), path)
    assert history.read_listing_history(spark, path).isEmpty()
    history.extend_listing_history(raw_listings(spark, [{"price": "1"}]), path)
    assert [(r.version, r.price, r.sightings) for r in history.read_listing_history(spark, path).collect()] == [(1, "1", 1)]
