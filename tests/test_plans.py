"""Physical plans: no Python evaluation, no Cartesian products, pruned scans,
pre-shuffle reduction of hot keys."""

import re

import pytest

from carlake.operators import (
    cleaning,
    engines,
    estimates,
    models,
    quality,
    sampling,
)


def plan_of(df) -> str:
    conf = df.sparkSession.conf
    conf.set("spark.sql.maxMetadataStringLength", "100000")  # else long column lists are cut off
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        conf.unset("spark.sql.maxMetadataStringLength")


def read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return (spark.read.parquet(f"{sf001}/car_listings.parquet"),
            spark.read.parquet(f"{sf001}/listing_store.parquet"))


REPORTS = {
    "model_stats": lambda raw, store: models.model_stats(store),
    "make_report": lambda raw, store: models.make_report(models.model_stats(store)),
    "make_price_summary": lambda raw, store: models.make_price_summary(store),
    "model_year_counts": lambda raw, store: models.model_year_counts(store),
    "top_models_per_make": lambda raw, store: models.top_models_per_make(models.model_stats(store)),
    "engine_groups": lambda raw, store: engines.engine_groups(store),
    "engine_bin_stats": lambda raw, store: engines.engine_bin_stats(store),
    "rank_models_in_bins": lambda raw, store: engines.rank_models_in_bins(store),
    "top_models_per_bin": lambda raw, store: engines.top_models_per_bin(store),
    "most_powerful_listings": lambda raw, store: engines.most_powerful_listings(store),
    "engine_nodes": lambda raw, store: engines.engine_nodes(store),
    "price_power_fit": lambda raw, store: estimates.price_power_fit(store),
    "approx_model_price_quantiles": lambda raw, store: estimates.approx_model_price_quantiles(store),
    "load_counts_by_year": lambda raw, store: quality.load_counts_by_year(raw),
    "cross_year_vins": lambda raw, store: quality.cross_year_vins(raw),
    "make_name_variants": lambda raw, store: quality.make_name_variants(raw),
}


SLOW_NODES = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def test_similar_engines_read_the_listings_no_more_after_the_distinct_engines(tables):
    plan = plan_of(engines.similar_engines(tables[1]))
    assert "FileScan" not in plan and not any(node in plan for node in SLOW_NODES)


def test_sample_coverage_stays_in_the_jvm(tables):
    plan = plan_of(sampling.sample_coverage(tables[1]))
    assert not any(node in plan for node in SLOW_NODES)


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_reports_stay_in_the_jvm_and_read_few_columns(tables, name):
    plan = plan_of(REPORTS[name](*tables))
    for node in SLOW_NODES:
        assert node not in plan
    assert read_schemas(plan)
    for schema in read_schemas(plan):
        assert "description" not in schema
        assert len(schema.split(",")) <= 5


def test_model_report_shuffles_once_after_partial_aggregation(tables):
    plan = plan_of(models.model_stats(tables[1]))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan and "partial_collect_set" in plan


def test_dedupe_limits_each_key_before_the_shuffle(tables):
    plan = plan_of(cleaning.clean_listings(tables[0]))
    exchange = plan.index("Exchange hashpartitioning")
    assert "WindowGroupLimit" in plan[exchange:] and "Partial" in plan[exchange:]


def test_top_model_is_hash_aggregated_before_the_winner(tables):
    plan = plan_of(engines.engine_groups(tables[1]))
    assert "HashAggregate" in plan
    assert plan.count("Exchange hashpartitioning") == 2


def test_broadcast_only_behind_a_size_check(spark):
    from carlake.operators.joins import broadcast_if_small

    small = spark.range(10)
    assert "broadcast" in str(broadcast_if_small(small)._jdf.queryExecution().logical()).lower()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "256")
    try:
        big = broadcast_if_small(spark.range(1000))
        assert "broadcast" not in str(big._jdf.queryExecution().logical()).lower()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
