import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from carlake.llm import mixing
from tests.llm.builders import documents, odd_documents, prose


def shares(sizes, weights=(5, 2, 1), ratio=1.5, most=2):
    """Targets by repeated sharing: full sources drop out, the rest is shared again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, target, open_ = ratio * sum(sizes.values()), {}, set(names)
    while open_:
        per = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if per * weight[s] >= most * sizes[s]}
        if not full:
            return target | {s: per * weight[s] for s in open_}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
        open_ -= full
    return target


def test_targets_and_taken_words(spark):
    rows = [(i, prose(i, 5 + i * 7 % 90), ["a", "b", "Z", "é", None][i % 5 if i % 3 else 0]) for i in range(900)]
    got = mixing.plan_mix(documents(spark, rows)).select("doc.*", "size", "target", "times").collect()
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(text.split())
    want, taken = shares(sizes), Counter()
    for r in got:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r["text"]))
        assert r["target"] == pytest.approx(want[r["source"]])
        assert 0 <= r["times"] <= 2
        taken[r["source"]] += r["size"] * r["times"]
    assert len(got) == 900
    for source, words in taken.items():
        assert abs(words - want[source]) <= 100  # about one document


def test_same_mix_again_and_rows_emitted(spark):
    docs = documents(spark, [(i, prose(i, 20), "ab"[i % 2]) for i in range(200)]).withColumn("copy", F.lit(1))
    times = {r[0]: r[1] for r in mixing.plan_mix(docs).select("doc.doc_id", "times").collect()}
    mixed = mixing.mix_documents(docs.repartition(7))
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == {k: v for k, v in times.items() if v}


def test_odd_rows_and_clashing_columns(spark):
    docs = odd_documents(spark)
    clash = docs.select("*", *[F.lit("x").alias(c) for c in ("size", "target", "times", "of", "doc", "coin")])
    assert mixing.plan_mix(clash).count() == docs.count()
    assert mixing.mix_documents(docs.limit(0)).count() == 0
