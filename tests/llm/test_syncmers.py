import hashlib
import random

from pyspark.sql import functions as F

from carlake.llm import syncmers
from tests.llm.builders import documents, odd_documents, prose


def edited(rows):
    """Brute force: the second half replaced by the next document's start."""
    down = sorted(rows, reverse=True)
    out = {}
    for i, (key, text, _) in enumerate(down):
        after, half = down[(i + 1) % len(down)][1] or "", len(text or "") // 2
        out[key] = (text or "")[:len(text or "") - half] + after[:half]
    return out


def test_edited_texts_of_neighbours(spark):
    rows = [(i * 3, ["é😀 " * (i % 9), None, "", prose(i, i % 60)][i % 4 if i % 5 else 3], "a") for i in range(211)]
    got = syncmers.edited_fingerprints(documents(spark, rows)).collect()
    assert {r.doc_id: r.edited for r in got} == edited(rows)
    assert all(r.n_chars == len(dict((a, b or "") for a, b, _ in rows)[r.doc_id]) for r in got)


def test_anchors_follow_the_definition(spark):
    text = prose(1, 300)
    row = spark.createDataFrame([(text,)], "text string").select(
        syncmers.anchors(F.col("text")).alias("found"),
        F.transform(F.split("text", " "), lambda w: F.xxhash64(w)).alias("h")).first()
    h = [1, 2, 3, 4, *row.h, 1, 2, 3, 4]
    runs = [h[i:i + 5] for i in range(len(h) - 4)]
    chosen = [min(r) in (r[0], r[4]) for r in runs]
    assert len(row.found) == sum(chosen)
    assert all(any(chosen[i:i + 4]) for i in range(len(chosen) - 3))


def test_likeness_of_equal_shifted_and_foreign_texts(spark):
    a, b = prose(1, 400), prose(2, 400)
    frame = spark.createDataFrame([("equal", a, a), ("shifted", a, "new start " + a), ("foreign", a, b),
                                   ("half", a, a[:len(a) // 2] + b[:len(a) // 2]), ("empty", "", None)],
                                  "name string, a string, b string")
    near = dict(frame.select("name", syncmers.likeness(syncmers.anchors(F.col("a")), syncmers.anchors(F.col("b")))
                             ).collect())
    assert near["equal"] == near["empty"] == 1.0
    assert near["shifted"] > 0.95 and near["foreign"] < 0.05 and 0.2 < near["half"] < 0.5


def test_odd_rows_and_clashing_columns(spark):
    docs = odd_documents(spark)
    assert syncmers.edited_fingerprints(docs.withColumn("piece", F.lit(1))).count() >= docs.count()
    assert syncmers.edited_fingerprints(docs.limit(0)).count() == 0
    one = syncmers.edited_fingerprints(documents(spark, [(7, "abcd", "a")])).first()
    assert one.edited == "abab" and hashlib.sha256(one.edited.encode()).hexdigest()


def test_a_character_put_before_a_text_without_blanks_changes_little(spark):
    rng = random.Random(8)
    text = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(600))
    rows = spark.createDataFrame([(text, "\u4e00" + text)], "a string, b string")
    found = rows.select(syncmers.likeness(syncmers.anchors(F.col("a")), syncmers.anchors(F.col("b")))).first()[0]
    assert 0.9 < found < 1
