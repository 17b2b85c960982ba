"""Engine reports: the grid, the SQL form, rankings and the ten-percent rule."""

import itertools
from collections import Counter

import pytest

from carlake.operators import clusters, engines
from carlake.sources import catalog
from tests.builders import stored_listings

ROWS = [  # model, power, displacement, price
    ("zeta", 105, 2000, "100.75"), ("eta", 105, 1900, "200.75"), ("iota", 98, 2000, "300.75"),
    ("kappa", 107, 2000, "400"), (None, 107, 2000, "600"), ("rho", 116, 2200, "500"),
    ("mu", 200, 3500, "call"), ("nu", 0, 2000, "700"), ("xi", 150, None, "800"),
]


def fixture(spark):
    return stored_listings(spark, [
        {"model_name": m, "power": float(p), "year": "2018", "vin": str(i),
         "engine_displacement": None if d is None else float(d), "price": pr}
        for i, (m, p, d, pr) in enumerate(ROWS)])


def by_cell(df):
    return {(r.bin_hp, r.bin_disp): (r.avg_price, r.max_horsepower, r.top_model)
            for r in df.collect()}


def test_grid_report(spark):
    assert by_cell(engines.engine_groups(fixture(spark))) == {
        (48, 79): (200.75, 105.0, "eta"),
        (49, 79): (400.0, 107.0, "kappa"),
        (49, 80): (500.0, 116.0, "rho"),
    }


def test_sql_report_over_catalog_table(spark, tmp_path):
    path = str(tmp_path / "store")
    fixture(spark).write.parquet(path)
    catalog.register_external_table(spark, "engine_fixture", path)
    out = engines.engine_groups_sql(spark, "engine_fixture")
    rows = [(r.bin_hp, r.bin_disp) for r in out.collect()]
    assert rows == sorted(rows)
    assert by_cell(out) == {
        (48, 79): (200.0, 105.0, "eta"),
        (49, 79): (500.0, 107.0, "kappa"),
        (49, 80): (500.0, 116.0, "rho"),
        (55, 85): (None, 200.0, "mu"),
    }
    catalog.drop_table(spark, "engine_fixture")
    assert spark.read.parquet(path).count() == len(ROWS)


def test_report_diff_lists_only_disagreeing_cells(spark, tmp_path):
    df = fixture(spark)
    path = str(tmp_path / "store")
    df.write.parquet(path)
    catalog.register_external_table(spark, "engine_fixture_diff", path)
    diff = engines.engine_report_diff(engines.engine_groups(df),
                                      engines.engine_groups_sql(spark, "engine_fixture_diff"))
    assert sorted((r.bin_hp, r.bin_disp) for r in diff.collect()) == [(48, 79), (49, 79), (55, 85)]


def test_similar_engines_fixture(spark):
    got = {(r.power, r.engine_displacement): (r.listings, r.avg_price, r.max_horsepower,
                                              r.top_model)
           for r in engines.similar_engines(fixture(spark)).collect()}
    assert got == {
        (98.0, 2000.0): (4, 250.5625, 107.0, "kappa"),
        (105.0, 1900.0): (4, 250.5625, 107.0, "kappa"),
        (105.0, 2000.0): (4, 250.5625, 107.0, "kappa"),
        (107.0, 2000.0): (5, 300.45, 116.0, "rho"),
        (116.0, 2200.0): (2, 450.0, 116.0, "rho"),
    }


def _accepted(store):
    return [(r.power, r.engine_displacement, r.model_name, float(r.price))
            for r in engines.accepted_for_grid(store).collect()]


def _linked(a, b):
    return (10 * max(a[0], b[0]) <= 11 * min(a[0], b[0])
            and 10 * max(a[1], b[1]) <= 11 * min(a[1], b[1]))


def test_similar_engines_equals_brute_force(spark, sf01):
    store = spark.read.parquet(f"{sf01}/listing_store.parquet")
    rows = _accepted(store)
    nodes = {(p, d) for p, d, _, _ in rows}
    expected = {}
    for node in nodes:
        members = [r for r in rows if _linked(node, r)]
        top = max(m[0] for m in members)
        expected[node] = (len(members), sum(m[3] for m in members) / len(members), top,
                          min(m[2] for m in members if m[0] == top))
    got = {(r.power, r.engine_displacement): (r.listings, r.avg_price, r.max_horsepower,
                                              r.top_model)
           for r in engines.similar_engines(store).collect()}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k][0] == v[0] and got[k][2:] == v[2:]
        assert got[k][1] == pytest.approx(v[1], rel=1e-12)


def test_clusters_equal_union_find(spark, sf01):
    store = spark.read.parquet(f"{sf01}/listing_store.parquet")
    rows = _accepted(store)
    nodes = sorted({(p, d) for p, d, _, _ in rows})
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n
    for a, b in itertools.combinations(nodes, 2):
        if _linked(a, b):
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    expected = {}
    for members in groups.values():
        member_rows = [r for r in rows if (r[0], r[1]) in set(members)]
        top = max(r[0] for r in member_rows)
        expected[min(members)] = (len(members), len(member_rows), top,
                                  min(r[2] for r in member_rows if r[0] == top))
    got = {(r.cluster_power, r.cluster_displacement): (r.nodes, r.listings, r.max_horsepower,
                                                       r.top_model)
           for r in clusters.engine_similarity_clusters(store).collect()}
    assert got == expected


def test_rank_expansion_in_small_chunks(spark, sf01, monkeypatch):
    store = spark.read.parquet(f"{sf01}/listing_store.parquet")
    whole = engines.rank_models_in_bins(store).collect()
    monkeypatch.setattr(engines, "RANK_CHUNK", 2)
    chunked = engines.rank_models_in_bins(store).collect()
    assert Counter(map(tuple, whole)) == Counter(map(tuple, chunked))
    per_cell = {}
    for r in chunked:
        per_cell.setdefault((r.bin_hp, r.bin_disp), []).append(r.rank)
    for ranks in per_cell.values():
        assert sorted(ranks) == list(range(1, len(ranks) + 1))


def test_top_one_per_cell_is_the_sql_top_model(spark, sf01, tmp_path):
    store = spark.read.parquet(f"{sf01}/listing_store.parquet")
    catalog.register_external_table(spark, "store_top", f"{sf01}/listing_store.parquet")
    sql = {(r.bin_hp, r.bin_disp): r.top_model
           for r in engines.engine_groups_sql(spark, "store_top").collect()}
    top1 = {(r.bin_hp, r.bin_disp): r.model_name
            for r in engines.top_models_per_bin(store, k=1).collect()}
    assert top1 == sql


def test_bin_stats_with_top_rank_equal_the_sql_report(spark, sf01):
    store = spark.read.parquet(f"{sf01}/listing_store.parquet")
    catalog.register_external_table(spark, "store_attach", f"{sf01}/listing_store.parquet")
    joined = engines.attach_top_model(engines.engine_bin_stats(store),
                                      engines.top_models_per_bin(store, k=1))
    sql = engines.engine_groups_sql(spark, "store_attach")
    assert joined.exceptAll(sql).count() == 0 and sql.exceptAll(joined).count() == 0


def test_restrict_to_makes_never_repeats_rows(spark, sf01):
    from carlake.operators import models
    store = spark.read.parquet(f"{sf01}/listing_store.parquet")
    stats = models.model_stats(store)
    makes = store.select("make_name").union(store.select("make_name"))
    assert models.restrict_to_makes(stats, makes).count() == stats.count()


def test_huge_prices_count_in_the_mean(spark):
    rows = stored_listings(spark, [{"price": p, "power": 100.0, "engine_displacement": 2000.0, "model_name": "q"}
                                   for p in ("99999999999999999999", "1.9")])
    rows.createOrReplaceTempView("huge_prices")
    for report in (engines.engine_bin_stats(rows), engines.engine_groups_sql(spark, "huge_prices")):
        assert report.first().avg_price == (1e20 + 1) / 2
