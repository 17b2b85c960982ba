import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from carlake.llm import infilling, jobs
from tests.llm.builders import documents, odd_documents, prose

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


@pytest.mark.parametrize("block", [3, 16, 4096])
def test_token_places_as_by_matching(monkeypatch, block):
    monkeypatch.setattr(infilling, "BLOCK", block)
    rng = random.Random(5)
    for _ in range(150):
        text = "".join(rng.choice("ab \n\té漢😀 \x1c") for _ in range(rng.randrange(60)))
        ends = [0] + [m.end() for m in TOKEN.finditer(text)]
        places = infilling.TokenPlaces(text)
        assert places.count == len(ends) - 1
        assert [places.characters(i) for i in range(len(ends))] == ends


def expected(doc_id, text):
    """The rewritten text by plain slicing."""
    text = text or ""
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    tokens = TOKEN.findall(text)
    a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(t) for t in (tokens[:a], tokens[a:b], tokens[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_and_restored(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choice(["a", " ", "\n", "é", "<", "P>", "<M>", "S", ">", "word"]) for _ in range(30)) for _ in range(200)]
    docs = documents(spark, [(i, t, "a") for i, t in enumerate(texts + [prose(3, 20000)])]).union(odd_documents(spark))
    found = infilling.fill_in_middle(docs).withColumn("restored", infilling.restore(F.col("output"), F.col("form"))).collect()
    assert len(found) == 213 and {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc.doc_id, r.doc.text)
        assert r.restored == (r.doc.text or "")
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0


def test_columns_of_the_input_may_have_any_name(spark):
    docs = documents(spark, [(1, "some text", "a")]).select("*", *[F.lit(7).alias(c) for c in ("form", "n", "cut", "whole", "a.b")])
    row = infilling.fill_in_middle(docs).first()
    assert row.doc["a.b"] == row.doc.form == 7 and row.n == 2


def test_report_over_a_stored_table(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = jobs.fill_in_middle(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n, form, prefix, middle, output = expected(r.doc_id, texts[r.doc_id])
        assert tuple(r) == (r.doc_id, n, form, prefix, middle, *(hashlib.sha256(t.encode()).hexdigest() for t in (
            output, texts[r.doc_id] or "")))
