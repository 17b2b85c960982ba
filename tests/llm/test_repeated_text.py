import hashlib
import random

import pytest

from carlake.llm import jobs, repeated_text
from tests.llm.builders import documents, odd_documents, prose


def kept_bytes(texts, length):
    """Brute force over every stretch of every text."""
    seen = {}
    for t in texts:
        for i in range(len(t) - length + 1):
            seen[t[i:i + length]] = seen.get(t[i:i + length], 0) + 1
    out = []
    for t in texts:
        gone = set()
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone.update(range(i, i + length))
        out.append(bytes(b for i, b in enumerate(t) if i not in gone))
    return out


def test_same_bytes_left_as_by_brute_force(spark):
    rng = random.Random(1)
    passages = [prose(1000 + i, n) for i, n in enumerate([25, 30, 31, 60])]
    texts = [" ".join(rng.choice([prose(rng.random(), 9), "é漢", *passages]) for _ in range(i % 7)) for i in range(60)]
    texts += ["ab" * 200, texts[5], prose(77, 60), "x" * 130 + prose(77, 60)[100:400], None]
    rows = [(i, t, "a") for i, t in enumerate(texts)]
    got = {r.doc.doc_id: bytes(r.kept) for r in repeated_text.remove_repeats(documents(spark, rows), 130).collect()}
    assert [got[i] for i in range(len(texts))] == kept_bytes([(t or "").encode() for t in texts], 130)


def test_rows_that_repeat_id_and_text_are_copies(spark):
    texts = [prose(i, n) for i, n in enumerate([25, 30, 40, 90])] + [prose(3, 90)[200:350]]
    rows = [(i, t, "a") for i, t in enumerate(texts)]
    rows += [rows[0], rows[1], rows[1], rows[3]]
    found = repeated_text.remove_repeats(documents(spark, rows), 130).collect()
    got = sorted((r.doc.doc_id, bytes(r.kept)) for r in found)
    assert got == sorted(zip([r[0] for r in rows], kept_bytes([r[1].encode() for r in rows], 130)))


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert repeated_text.remove_repeats(docs).count() == docs.count()
    assert repeated_text.remove_repeats(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        repeated_text.remove_repeats(docs, 50)


def test_report_removes_passages_from_400_bytes_on(spark, scratch_dir):
    """Each passage stands in two texts; beside it the texts differ."""
    sizes = [300, 399, 400, 401, 480, 900]
    passages = [prose(i, 200)[:n - 1] + "!" for i, n in enumerate(sizes)]
    rows = [(2 * i + j, f"{prose(100 + 2 * i + j, 60)}{'<['[j]}{p}{'>]'[j]}{prose(300 + 2 * i + j, 60)}", "a")
            for i, p in enumerate(passages) for j in (0, 1)]
    documents(spark, rows + [(99, None, "a")]).write.parquet(f"{scratch_dir}/documents.parquet")
    found = {r.doc_id: r for r in jobs.remove_repeated_passages(spark, scratch_dir).collect()}
    for key, text, _ in rows:
        size = sizes[key // 2] if sizes[key // 2] >= 400 else 0
        kept = text.replace(passages[key // 2], "") if size else text
        assert tuple(found[key]) == (key, len(text), size, int(size > 0), hashlib.sha256(kept.encode()).hexdigest())
    assert tuple(found[99])[1:4] == (0, 0, 0)
