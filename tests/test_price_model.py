"""The price model on made-up cars whose prices follow from what they are."""

import math
import random
from datetime import datetime

from carlake.operators import price_model
from tests.builders import raw_listings


def cars(n, seed, **changes):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        model, year, mileage = rng.choice("abcd"), rng.randrange(2010, 2020), rng.randrange(200_000)
        price = 8000 * (1 + "abcd".index(model)) * 1.1 ** (year - 2010) * (1 - mileage / 400_000) * rng.uniform(0.95, 1.05)
        rows.append({"listing_id": f"{seed}-{i}", "make_name": "Velt", "model_name": model, "year": str(year),
                     "mileage": str(float(mileage)), "price": f"{price:.1f}", "power": None} | changes)
    return rows


def test_a_stored_model_predicts_later_cars(spark, scratch_dir):
    path = f"{scratch_dir}/model"
    price_model.train_price_model(price_model.first_listings(raw_listings(spark, cars(600, 1))), path)
    later = cars(80, 2)
    strange = [cars(1, 3 + i, **c)[0] for i, c in enumerate([
        {"make_name": "never seen", "model_name": None}, {"year": None, "mileage": None}, {"mileage": "9" * 300},
        {"mileage": "-5", "power": "0 hp"}, {"model_name": "", "power": "9" * 30 + " hp"}])]
    found = {r.listing_id: r for r in price_model.predict_prices(raw_listings(spark, later + strange), path).collect()}
    assert len(found) == 85 and all(0 < r.predicted_price < math.inf for r in found.values())
    errors = [abs(found[r["listing_id"]].predicted_price / float(r["price"]) - 1) for r in later]
    assert sum(errors) / len(errors) < 0.15
    dearer = price_model.predict_prices(raw_listings(spark, [r | {"price": "1"} for r in later]), path).collect()
    assert all(r.predicted_price == found[r.listing_id].predicted_price for r in dearer)


def test_only_the_first_landing_counts(spark):
    rows = [{"listing_id": "a", "price": p, "ingested_at": datetime(2020, m, 1)} for m, p in ((2, "5"), (1, "9"), (1, "9"), (3, "1"))]
    rows += [{"listing_id": "b", "price": p, "ingested_at": datetime(2020, m, 1)} for m, p in ((1, "call"), (2, "7"))]
    assert [(r.listing_id, r.price) for r in price_model.first_listings(raw_listings(spark, rows)).collect()] == [("a", "9")]
