"""Price cuts from rows in any order and any split, with restarts between the batches."""

import random
from datetime import datetime, timedelta
from itertools import pairwise

import pytest

from carlake.streaming import listings as streams
from carlake.streaming import price_alerts
from tests.builders import raw_listings

START = datetime(2020, 1, 1)


def expected(rows):
    seen = {}
    for r in rows:
        if r["price"] not in (None, "call", "0"):
            seen.setdefault(r["listing_id"], {})[r["ingested_at"]] = float(r["price"])
    return {(key, b, prices[a], prices[b]) for key, prices in seen.items()
            for a, b in pairwise(sorted(prices)) if prices[b] < prices[a]}


@pytest.mark.parametrize("order", ["forward", "backward", "mixed"])
def test_alerts_follow_the_order_of_landing_not_of_arrival(spark, scratch_dir, order):
    rng = random.Random(9)
    rows = [{"listing_id": str(rng.randrange(6)), "price": rng.choice([None, "call", "0", "10", "20.5", "30"]),
             "ingested_at": START + timedelta(hours=i, microseconds=i)} for i in range(90)]
    rows += rows[:20]  # copies
    rows = sorted(rows, key=lambda r: r["ingested_at"], reverse=order == "backward")
    if order == "mixed":
        rng.shuffle(rows)
    land, alerts, state = (f"{scratch_dir}/{n}" for n in ("land", "alerts", "state"))
    for end in (30, 31, 110):  # each round ends the query, and the next one goes on from its checkpoint
        start = {30: 0, 31: 30, 110: 31}[end]
        raw_listings(spark, rows[start:end]).coalesce(1).write.mode("append").parquet(land)
        for _ in range(2):  # the second start finds nothing new
            price_alerts.start_price_drop_alerts(streams.file_stream(spark, land), alerts, state).awaitTermination()
        found = [tuple(r) for r in price_alerts.read_price_drop_alerts(spark, alerts).collect()]
        assert len(found) == len(set(found)) and set(found) == expected(rows[:end])


def test_listings_are_brought_up_to_date_without_python(spark, scratch_dir):
    """A call of Python for each listing would take most of the time."""
    raw_listings(spark, [{"price": "10"}, {"price": "9"}]).write.parquet(f"{scratch_dir}/land")
    query = price_alerts.start_price_drop_alerts(
        streams.file_stream(spark, f"{scratch_dir}/land"), f"{scratch_dir}/alerts", f"{scratch_dir}/state")
    query.awaitTermination()
    plan = query._jsq.explainInternal(False)
    assert "StateStoreSave" in plan and "Pandas" not in plan and "Python" not in plan


def test_rows_of_one_time_count_once_in_any_order(spark, scratch_dir):
    rows = [{"listing_id": "a", "price": p, "ingested_at": START + timedelta(days=d)} for d, p in ((0, "30"), (1, "10"), (1, "20"), (2, "15"))]
    raw_listings(spark, rows).coalesce(1).write.parquet(f"{scratch_dir}/land")
    price_alerts.start_price_drop_alerts(
        streams.file_stream(spark, f"{scratch_dir}/land"), f"{scratch_dir}/alerts", f"{scratch_dir}/state").awaitTermination()
    found = [tuple(r) for r in price_alerts.read_price_drop_alerts(spark, f"{scratch_dir}/alerts").collect()]
    assert found == [("a", START + timedelta(days=1), 30, 10)]
