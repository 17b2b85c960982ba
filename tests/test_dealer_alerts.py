"""Silent dealers from rows in any order and any split, with restarts between; all rows are made up for the tests."""

import random
from datetime import datetime, timedelta
from itertools import pairwise

import pytest

from carlake.streaming import dealer_alerts
from carlake.streaming import listings as streams
from tests.builders import raw_listings

START = datetime(2020, 1, 1)
LIMIT = timedelta(hours=720)


def expected(rows):
    seen, now = {}, max(r["ingested_at"] for r in rows)
    for r in rows:
        if r["sp_id"] is not None:
            seen.setdefault(r["sp_id"], set()).add(r["ingested_at"])
    return {(dealer, a, b) for dealer, times in seen.items()
            for a, b in pairwise([*sorted(times), None]) if (b or now) - a > LIMIT}


@pytest.mark.parametrize("order", ["forward", "backward", "mixed"])
def test_alerts_follow_the_rows_so_far(spark, scratch_dir, order):
    rng = random.Random(5)
    rows = [{"sp_id": rng.choice([None, "a", "b", "c", f"rare{i % 9}"]), "ingested_at": START + timedelta(days=rng.uniform(0, 400))}
            for i in range(70)]
    rows += rows[:9]  # copies
    rows.sort(key=lambda r: r["ingested_at"], reverse=order == "backward")
    if order == "mixed":
        rng.shuffle(rows)
    land, path, state = (f"{scratch_dir}/{n}" for n in ("land", "dealers", "state"))
    for start, end in ((0, 20), (20, 21), (21, len(rows))):  # each round goes on from the last one's checkpoint
        raw_listings(spark, rows[start:end]).coalesce(1).write.mode("append").parquet(land)
        for _ in range(2):  # the second start finds nothing new
            dealer_alerts.start_silent_dealer_alerts(streams.file_stream(spark, land), path, state).awaitTermination()
        found = [tuple(r) for r in dealer_alerts.read_silent_dealer_alerts(spark, path).collect()]
        assert len(found) == len(set(found)) and set(found) == expected(rows[:end])


def test_exactly_thirty_days_are_no_silence_and_rows_without_a_dealer_show_the_time(spark):
    rows = [{"sp_id": "a", "ingested_at": START}, {"sp_id": "a", "ingested_at": START + LIMIT},
            {"sp_id": None, "ingested_at": START + 2 * LIMIT}]
    spans = dealer_alerts.dealer_spans(raw_listings(spark, rows))
    assert dealer_alerts.silent_dealers(spans).isEmpty()
    later = raw_listings(spark, [{"sp_id": None, "ingested_at": START + 2 * LIMIT + timedelta(microseconds=1)}])
    alerts = dealer_alerts.silent_dealers(spans.union(dealer_alerts.dealer_spans(later)))
    assert [tuple(r) for r in alerts.collect()] == [("a", START + LIMIT, None)]
