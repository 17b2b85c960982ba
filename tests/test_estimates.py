"""Samples, sketches and fits: checked against exact or brute-force values."""

import math

import numpy as np
from pyspark.sql import functions as F

from carlake.operators import estimates, models, sampling
from carlake.operators.engines import accepted_for_grid
from carlake.operators.quality import quarantine_reasons
from tests.builders import raw_listings


def test_keyed_sample_properties(spark, sf01):
    raw = spark.read.parquet(f"{sf01}/car_listings.parquet")
    n = raw.count()
    keys = sampling.LANDING_KEY
    quarter = sampling.sample_rows(raw, 0.25, keys=keys)
    half = sampling.sample_rows(raw, 0.5, keys=keys)
    k = quarter.count()
    assert abs(k - 0.25 * n) <= 4 * math.sqrt(n * 0.25 * 0.75) + 1
    assert quarter.exceptAll(half).count() == 0
    assert sampling.sample_rows(raw.repartition(5), 0.25, keys=keys).exceptAll(quarter).count() == 0
    assert sampling.sample_rows(raw, 1.0, keys=keys).count() == n
    copies = raw.unionAll(raw)
    kept = sampling.sample_rows(copies, 0.25, keys=keys)
    assert kept.count() == 2 * k


def test_approx_model_counts_within_bound(spark, sf01):
    store = spark.read.parquet(f"{sf01}/listing_store.parquet")
    exact = {(r.make_name, r.model_name): r["count"]
             for r in models.complete_rows(store).groupBy("make_name", "model_name")
             .count().collect()}
    f = 0.1
    for r in sampling.approx_model_counts(store, f).collect():
        n = exact[(r.make_name, r.model_name)]
        assert abs(r.est_count - n) <= 4 * math.sqrt(n * (1 - f) / f) + 1 / f


def test_approx_distinct_vins_within_bound(spark, sf01):
    store = spark.read.parquet(f"{sf01}/listing_store.parquet")
    exact = {r.make_name: r.n for r in store.where("make_name is not null")
             .groupBy("make_name").agg(F.countDistinct("vin").alias("n")).collect()}
    got = {r.make_name: r.distinct_vins
           for r in estimates.approx_distinct_vins_per_make(store).collect()}
    assert got.keys() == exact.keys()
    for make, n in exact.items():
        assert abs(got[make] - n) <= max(0.05 * n, 2)


def test_approx_quantiles_are_prices_of_allowed_rank(spark, sf01):
    store = spark.read.parquet(f"{sf01}/listing_store.parquet")
    prices = {}
    for r in models.parsed_report_rows(store).where("price_f is not null").collect():
        prices.setdefault((r.make_name, r.model_name), []).append(r.price_f)
    out = estimates.approx_model_price_quantiles(store).collect()
    assert len(out) == models.model_stats(store).count()
    for r in out:
        values = sorted(prices[(r.make_name, r.model_name)])
        n = len(values)
        for q, est in ((0.5, r.p50_price), (0.9, r.p90_price)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_price_power_fit_matches_least_squares(spark, sf01):
    store = spark.read.parquet(f"{sf01}/listing_store.parquet")
    data = {}
    for r in accepted_for_grid(store).where("make_name is not null").collect():
        data.setdefault(r.make_name, []).append((float(r.power), float(r.price)))
    got = {r.make_name: r for r in estimates.price_power_fit(store).collect()}
    expected = {m: v for m, v in data.items() if len({x for x, _ in v}) >= 2}
    assert got.keys() == expected.keys()
    for make, pts in expected.items():
        x, y = np.array(pts).T
        slope, intercept = np.polyfit(x, y, 1)
        assert got[make].rows == len(pts)
        assert math.isclose(got[make].slope, slope, rel_tol=1e-6, abs_tol=1e-6)
        assert math.isclose(got[make].intercept, intercept, rel_tol=1e-6, abs_tol=1e-3)


def test_quarantine_reasons_fixture(spark):
    raw = raw_listings(spark, [
        {"vin": "ok", "year": "2018", "price": "1.0", "make_name": "M", "model_name": "X",
         "power": "100 hp", "engine_displacement": "2000.0"},
        {"vin": "bad", "year": "20l8", "price": "call", "make_name": None, "model_name": "True",
         "power": "130 kW", "engine_displacement": "2000.0"},
        {"vin": "zero", "year": " 2018", "price": "5", "make_name": "M", "model_name": "X",
         "power": "0 hp", "engine_displacement": None},
    ])
    got = sorted((r.vin, r.reason) for r in quarantine_reasons(raw).collect())
    assert got == [("bad", "engine"), ("bad", "make"), ("bad", "model"), ("bad", "price"),
                   ("bad", "year"), ("zero", "engine")]


def test_price_power_fit_skips_makes_with_one_power(spark):
    from tests.builders import stored_listings
    rows = [("solo", 150.0, "100.0"), ("solo", 150.0, "300.0"),
            ("pair", 100.0, "10.0"), ("pair", 200.0, "30.0"), ("pair", 300.0, "50.0")]
    store = stored_listings(spark, [
        {"make_name": m, "model_name": "x", "power": p, "engine_displacement": 2000.0,
         "price": pr, "year": "2018"} for m, p, pr in rows])
    got = {r.make_name: r for r in estimates.price_power_fit(store).collect()}
    assert list(got) == ["pair"]
    assert math.isclose(got["pair"].slope, 0.2) and math.isclose(got["pair"].intercept, -10.0)
