import random
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from carlake.llm import near_duplicates
from tests.llm.builders import WORDS, documents, odd_documents, prose


def shingles(text, n):
    words = (text or "").lower().split()
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def groups(rows, n, percent=80):
    """Brute force: all pairs, then the smallest id reachable."""
    sets = {key: shingles(text, n) for key, text, _ in rows}
    group = {key: key for key in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_links_out_of_reach_are_found(spark, monkeypatch):
    """Texts on one template, half of them with a near copy that begins otherwise."""
    for name, value in {"REACH": 1, "TREES": 1, "DEPTH": 0}.items():  # all are candidates, and few are in reach
        monkeypatch.setattr(near_duplicates, name, value)
    template, rows = prose(1, 150), []
    for i in range(100):
        text = f"{template} {prose(100 + i, 40)}"
        for copy in (text, f"{prose(900 + i, 12)} {text}")[:1 + i % 2]:
            rows.append((len(rows), copy, "a"))
    got = near_duplicates.group_documents(documents(spark, rows), words=4, threshold=0.9).collect()
    assert {r.doc_id: r.component_id for r in got} == groups(rows, 4, 90)


def test_same_groups_as_all_pairs(spark):
    rng, rows = random.Random(3), []
    for base in range(12):
        words = prose(base, 80).split()
        for _ in range(rng.choice([1, 2, 15])):
            words = list(words)
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = rng.choice(WORDS)
            rows.append((len(rows), " ".join(words), "a"))
    rows += [(900, "Two  words", "a"), (901, "two words", "a"), (902, "", "a"), (903, None, "a")]
    got = {r.doc_id: r for r in near_duplicates.group_documents(documents(spark, rows), words=4).collect()}
    assert {k: r.component_id for k, r in got.items()} == groups(rows, 4)
    assert {k: r.n_shingles for k, r in got.items()} == {k: len(shingles(t, 4)) for k, t, _ in rows}


def test_one_of_each_group_stays(spark):
    docs = odd_documents(spark).withColumn("copy", F.lit(1))
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter({None: 2, 3: 2} | dict.fromkeys([1, 2, 4, 5, 7, 8, 9], 1))
    assert near_duplicates.group_documents(docs.limit(0)).count() == 0


def test_few_pairs_are_compared_in_a_large_group_of_near_copies(spark, monkeypatch):
    """Texts on one template, each nearly similar enough to all others."""
    template, compared, confirmed = prose(1, 150), [], near_duplicates._confirmed

    def counted(pairs, *args):
        compared.append(pairs.count())
        return confirmed(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", counted)
    rows = [(i, f"{template} {prose(100 + i, 22)}", "a") for i in range(300)]
    got = near_duplicates.group_documents(documents(spark, rows), words=4).collect()
    assert {r.doc_id: r.component_id for r in got} == groups(rows, 4)
    assert sum(compared) < 10 * len(rows)


def test_only_texts_that_may_be_alike_are_put_in_order(spark):
    texts = [prose(i, 60) for i in range(100)]
    sets = [near_duplicates.shingle_set(t, 4) for t in [*texts, texts[0] + " more"]]
    rows = [(i, len(s), near_duplicates._signature(s)) for i, s in enumerate(sets)]
    placed = near_duplicates._orders(spark.createDataFrame(rows, "id long, n long, signature binary")).collect()
    assert {0, 100} <= {r.id for r in placed} and len(placed) < 50


def test_shingles_that_stand_in_one_part_are_left_out(spark):
    texts = [prose(i, 60) for i in range(20)]
    found = [near_duplicates.shingle_set(t, 4).tobytes() for t in [*texts, texts[0] + " more"]]
    sets = spark.createDataFrame(list(enumerate(found)), "id long, set binary")
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    parts = sets.select("id", F.col("id").alias("part"))
    apart = near_duplicates._rare_shingles(sets, parts, 0.8).collect()
    assert {r.id for r in apart} == {0, 20}
    joined = parts.withColumn("part", F.col("part") % 20)
    assert near_duplicates._rare_shingles(sets, joined, 0.8).count() == 0


def test_few_sets_are_handled_at_once():
    frames = [pd.DataFrame({"id": range(start, start + n)}) for start, n in ((0, 1200), (1200, 0), (1200, 3))]
    parts = list(near_duplicates._slices(iter(frames)))
    assert max(map(len, parts)) <= near_duplicates.SETS
    assert [i for p in parts for i in p["id"]] == list(range(1203))


def test_few_texts_at_once_go_to_python(spark):
    def sizes(frames):
        for frame in frames:
            yield pd.DataFrame({"n": [len(frame)]})

    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name, None)
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    found = near_duplicates._computed(spark.range(0, 1700, 1, 1).mapInPandas(sizes, "n long")).collect()
    assert sum(r.n for r in found) == 1700 and max(r.n for r in found) <= near_duplicates.SETS
    assert spark.conf.get(name, None) == before
