"""The make and model report and its derived reports."""

from carlake.operators import models
from carlake.operators.sampling import sample_coverage
from tests.builders import stored_listings


def fixture(spark):
    rows = [
        ("alpha", "one", "1000", "2019"), ("alpha", "one", "3000", "2018"),
        ("alpha", "one", "call", "2019"), ("alpha", "one", None, "2020"),
        ("alpha", "two", "call", "2019"), ("alpha", "true", "500", "2019"),
        ("alpha", "three", "2500.5", "2020"), ("beta", "one", "700", "n/a"),
        (None, "one", "900", "2019"),
    ]
    return stored_listings(spark, [
        {"make_name": m, "model_name": o, "price": p, "year": y} for m, o, p, y in rows])


def test_model_stats_fixture(spark):
    got = {(r.make_name, r.model_name): r for r in models.model_stats(fixture(spark)).collect()}
    assert set(got) == {("alpha", "one"), ("alpha", "three"), ("beta", "one")}
    one = got[("alpha", "one")]
    assert (one["count"], one.min_price, one.max_price, one.avg_price) == (3, 1000, 3000, 2000)
    assert (one.total_years, one.years_available) == (2, [2018, 2019])
    assert got[("beta", "one")].years_available == []
    assert got[("alpha", "three")].avg_price == 2500.5


def test_make_report_flattens_back(spark, sf01):
    store = spark.read.parquet(f"{sf01}/listing_store.parquet")
    stats = models.model_stats(store)
    report = models.make_report(stats)
    assert report.count() == stats.select("make_name").distinct().count()
    assert models.flatten_make_report(report).exceptAll(stats).count() == 0
    assert stats.exceptAll(models.flatten_make_report(report)).count() == 0
    for row in report.collect():
        names = [m.model_name for m in row.models]
        assert names == sorted(names)


def test_make_price_summary_weighs_listings(spark):
    got = {r.make_name: r for r in models.make_price_summary(fixture(spark)).collect()}
    alpha = got["alpha"]
    assert (alpha.models, alpha.listings) == (2, 4)
    assert alpha.avg_price == (1000 + 3000 + 2500.5) / 3
    assert alpha.total_years == 3


def test_sample_coverage_is_exact_at_one(spark, sf01):
    store = spark.read.parquet(f"{sf01}/listing_store.parquet")
    cov = {r.fraction: r for r in sample_coverage(store).collect()}
    assert cov[1.0].row_count == models.complete_rows(store).count()
    assert cov[1.0].valid_groups == models.model_stats(store).count()
    assert cov[0.25].row_count <= cov[0.5].row_count <= cov[1.0].row_count
    assert cov[0.25].valid_groups <= cov[1.0].valid_groups
