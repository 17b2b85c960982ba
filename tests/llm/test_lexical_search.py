import math
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from carlake.llm import jobs, lexical_search
from tests.llm.builders import documents, odd_documents, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, k=10):
    """Scores of all documents for all items, by the formula."""
    counts = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    df = Counter(t for _, c in counts for t in c)
    n, total = len(counts), sum(sum(c.values()) for _, c in counts)
    out = set()
    for item, text in items:
        found = []
        for doc, c in counts:
            m = 25 + 75 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms(text) if t in c)
            if score > 0:
                found.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:k], 1)}
    return out


def run(spark, docs, items, path, k=10):
    lexical_search.build_index(docs).write.parquet(path)
    return lexical_search.search(spark.read.parquet(path), items, k)


def test_numbers_are_written_and_read():
    values = np.array([0, 1, 127, 128, 16383, 16384, 2**31 - 1, 5])
    data, ends = lexical_search.encode(values)
    assert (lexical_search.decode(data.tobytes()) == values).all() and ends[-1] == len(data)


@pytest.mark.parametrize("sizes", [(128, 2_000_000), (3, 150)])
def test_ranks_as_by_brute_force(spark, scratch_dir, monkeypatch, sizes):
    rng = random.Random(3)
    texts = [prose(i, rng.choice([1, 5, 40, 300])) + rng.choice(["", " Rare", " É漢 x_y"]) for i in range(400)]
    rows = [(i, t, "a") for i, t in enumerate(texts + texts[:50])]
    items = [(i, prose(1000 + i, rng.choice([1, 8, 30])) + rng.choice(["", " RARE rare", " é"])) for i in range(30)]
    items += [(30, None), (31, ""), (32, "unknown"), (33, "rare"), (33, "rare"), (34, "x")]
    # Small shards and blocks are built in this process, so that the changed sizes hold.
    monkeypatch.setattr(lexical_search, "BLOCK", sizes[0])
    monkeypatch.setattr(lexical_search, "SHARD_POSTINGS", sizes[1])
    monkeypatch.setattr(lexical_search.TaskContext, "get", lambda: type("Task", (), {"partitionId": lambda self: 0})())
    parts = list(lexical_search._index(iter([pd.DataFrame(rows, columns=["doc_id", "text", "source"])])))
    index = spark.createDataFrame(pd.concat(parts), lexical_search.INDEX_SCHEMA)
    index.write.parquet(f"{scratch_dir}/index")
    found = lexical_search.search(spark.read.parquet(f"{scratch_dir}/index"),
                                  spark.createDataFrame(items, "item_id long, text string"))
    expected = brute_force([r[:2] for r in rows], items)
    assert {tuple(r) for r in found.collect()} == expected and found.count() == len(expected)


def test_odd_and_empty_tables(spark, scratch_dir, monkeypatch):
    docs = odd_documents(spark)
    items = spark.createDataFrame([(1, "one two"), (2, "漢字"), (None, "one"), (3, None)], "item_id long, text string")
    monkeypatch.setattr(lexical_search, "PASS_TERMS", 1)  # several passes
    found = {tuple(r)[:3] for r in run(spark, docs, items, f"{scratch_dir}/a").collect()}
    assert found == {(1, 1, 3), (1, 2, 3), (None, 1, 3), (None, 2, 3), (2, 1, 9)}
    assert run(spark, docs, items.limit(0), f"{scratch_dir}/b").count() == 0
    assert run(spark, docs.limit(0), items, f"{scratch_dir}/c").count() == 0


def test_report_over_stored_tables(spark, sf001):
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{sf001}/{t}.parquet").select(c, "text").collect()]
                   for t, c in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert {tuple(r) for r in jobs.search_benchmark_items(spark, sf001).collect()} == brute_force(docs, items)
