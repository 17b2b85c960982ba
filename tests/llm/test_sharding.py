from collections import Counter, defaultdict

from pyspark.sql import functions as F

from carlake.llm import sharding
from tests.llm.builders import documents, odd_documents, prose


def test_equal_counts_gapless_slots_and_mixture(spark):
    rows = [(i, prose(i, 3), "hot" if i % 3 else f"s{i % 7}") for i in range(1003)]
    got = sharding.shard_documents(documents(spark, rows), shards=16).collect()
    slots, mixture = defaultdict(list), defaultdict(Counter)
    for r in got:
        slots[r.shard].append(r.slot)
        mixture[r.source][r.shard] += 1
    assert sorted(r.doc_id for r in got) == list(range(1003))
    assert set(slots) == set(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} == {62, 63}
    for source, by_shard in mixture.items():
        even = sum(by_shard.values()) / 16
        assert all(abs(by_shard[s] - even) < 2 for s in range(16)), source


def test_does_not_depend_on_partitions(spark):
    docs = documents(spark, [(i, prose(i, 3), "ab"[i % 2]) for i in range(300)])
    first = {r.doc_id: (r.shard, r.slot) for r in sharding.shard_documents(docs).collect()}
    again = {r.doc_id: (r.shard, r.slot) for r in sharding.shard_documents(docs.repartition(5, "text")).collect()}
    assert first == again


def test_odd_rows_few_rows_and_clashing_columns(spark):
    docs = odd_documents(spark)
    clash = docs.select("*", *[F.lit("x").alias(c) for c in ("shard", "slot", "stratum", "part", "place", "of")])
    got = sharding.shard_documents(clash)
    assert got.columns == [c for c in clash.columns if c not in ("shard", "slot")] + ["shard", "slot"]
    assert got.count() == docs.count()
    assert sharding.shard_documents(docs.limit(0)).count() == 0
