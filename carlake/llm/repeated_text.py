"""Remove passages that repeat anywhere in a corpus, to the byte.

A byte is removed if a stretch of ``length`` bytes that covers it also starts
elsewhere, in the same text or another.  A suffix array over the corpus would
show all such stretches, but it is one structure over all bytes.  Here the
stretches are narrowed down by hashes instead, each step an ordinary grouping:

1. Every stretch has an anchor, the place of the smallest short hash in it.  Equal
   stretches have their anchors at equal offsets, so stretches are compared
   by anchor and offset.  Offsets are taken in spans of ``SPAN``.
2. All stretches of a span share a core.  A span whose core is nowhere else
   holds no repeated stretch; that settles most of the corpus.
3. If a span's hull, the bytes of all its stretches together, is found elsewhere,
   all its stretches repeat.  That settles the inside of repeated passages.
4. Only at the ends of passages are single stretches hashed and counted.

No step compares the members of a group with each other, and counts are combined
before they are shuffled, so a passage may stand in any number of texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlake.llm.rolling import Stretches
from carlake.llm.shipping import ship_package
from carlake.plans.workspace import shared_dir

SPAN = 100
#: Bytes of the short hashes that anchors are chosen by.
SHORT = 16


def _smallest(values: np.ndarray, window: int) -> np.ndarray:
    """For each full window of ``values`` the place of its first smallest one, by the upper half."""
    # The place fills the lower half, so that one minimum finds both.  Minima of
    # windows of a power of two are doubled step by step; two cover the window.
    low = np.uint64(0xFFFFFFFF)
    best, width = (values & ~low) | np.arange(len(values), dtype=np.uint64), 1
    while 2 * width <= window:
        best, width = np.minimum(best[:-width], best[width:]), 2 * width
    count = len(values) - window + 1
    return (np.minimum(best[:count], best[window - width:][:count]) & low).astype(np.int64)


def spans_of(data: bytes, length: int) -> dict[str, np.ndarray]:
    """The spans of all stretches: first and last start, and hashes of core and hull.

    A hull that would reach beyond the text has hash 0 and equals only that of the same text.
    """
    count = len(data) - length + 1
    if count < 1:
        return {c: np.empty(0, np.int64) for c in ("start", "last", "core", "hull")}
    all_ = Stretches(data)
    at = np.arange(len(data) - SHORT + 1)
    anchor = _smallest(all_.hash(at, at + SHORT), length - SHORT + 1)
    offset = anchor - np.arange(count)
    block = offset // SPAN
    new = np.flatnonzero(np.r_[True, (np.diff(anchor) != 0) | (np.diff(block) != 0)])
    last = np.r_[new[1:], count] - 1
    anchor, block = anchor[new], block[new]
    # Offsets of a span run from block * SPAN on; the smallest is that of the last stretch.
    begin, end = anchor - block * SPAN - SPAN + 1, anchor - block * SPAN + length
    inner_begin, inner_end = anchor - block * SPAN, anchor - block * SPAN - SPAN + 1 + length
    # Where in the core the anchor stands is part of what must be equal.
    salt = (block.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    core = all_.hash(inner_begin, np.minimum(inner_end, len(data))) ^ salt
    whole = (begin >= 0) & (end <= len(data))
    hull = np.where(whole, all_.hash(np.maximum(begin, 0), np.minimum(end, len(data))) ^ salt, np.uint64(0))
    return {"start": new, "last": last, "core": core.view(np.int64), "hull": hull.view(np.int64)}


def _find_spans(length: int):
    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [spans_of(text.encode(), length) for text in frame["text"]]
            keys = np.repeat(frame["key"].to_numpy(), [len(f["start"]) for f in found])
            yield pd.DataFrame({"key": keys} | {
                c: np.concatenate([f[c] for f in found]) for c in ("start", "last", "core", "hull")})
    return find


def _hash_stretches(length: int):
    def hash_(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, spans in zip(*(batch.column(c) for c in ("key", "text", "spans"))):
                all_ = Stretches(text.as_py().encode())
                spans = spans.values
                first = spans.field("start").to_numpy()
                size = spans.field("last").to_numpy() - first + 1
                at = np.repeat(first - np.r_[0, np.cumsum(size)[:-1]], size) + np.arange(size.sum())
                yield pa.RecordBatch.from_pydict({
                    "key": np.full(len(at), key.as_py()), "start": at.astype(np.int32),
                    "hash": all_.hash(at, at + length).view(np.int64)})
    return hash_


def cut(data: bytes, runs: list[tuple[int, int]]) -> tuple[bytes, list[tuple[int, int]]]:
    """The data without the runs ``(start, end)``, and the runs with touching ones merged."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    kept, at = [], 0
    for start, end in merged:
        kept.append(data[at:start])
        at = end
    return b"".join([*kept, data[at:]]), merged


def repeated_runs(texts: DataFrame, length: int) -> DataFrame:
    """For each ``key`` with repeated stretches, ``runs``: an array of their ``start`` and ``end``.

    ``texts`` may have more columns than ``key`` and ``text``.  A later join of the same rows by ``key``
    shares the shuffle in which they are brought together with their open spans here.
    """
    spans = texts.where("text IS NOT NULL").select("key", "text").mapInPandas(_find_spans(length), "key long, start int, last int, core long, hull long")
    twice = F.count(F.lit(1)) > 1
    cores = spans.groupBy("core").agg(twice.alias("again")).where("again").select("core")
    # A hull beyond the text's ends is found again only in rows that share the key.
    alone = F.when(F.col("hull") == 0, F.xxhash64("key", "start")).otherwise(0)
    likely = spans.join(cores, "core").withColumn("alone", alone).checkpoint()

    # Spans with equal hulls are one case, looked at in one of its places.
    place = F.struct("key", "start", "last")
    cases = (likely.groupBy("core", "hull", "alone")
             .agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("place")))
    hulls = cases.where("n > 1").select("core", "hull", "alone")
    settled = likely.join(hulls, ["core", "hull", "alone"], "left_semi").select("key", "start", "last")
    # Of cores with a single case nothing is left to find out.
    mixed = cases.groupBy("core").agg(twice.alias("again")).where("again").select("core")
    open_ = (cases.join(mixed, "core").select("place.*")
             .groupBy("key").agg(F.collect_list(F.struct("start", "last")).alias("spans")))
    single = texts.join(open_, "key").mapInArrow(_hash_stretches(length), "key long, start int, hash long")
    hashes = single.groupBy("hash").agg(twice.alias("again")).where("again").select("hash")
    found = single.join(hashes, "hash").select("key", "start", F.col("start").alias("last"))
    return (settled.union(found).groupBy("key")
            .agg(F.collect_list(F.struct("start", (F.col("last") + length).alias("end"))).alias("runs")))


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Each row as struct ``doc`` with its text's ``n_bytes``, ``runs`` removed and bytes ``kept``.

    Texts are taken as UTF-8, null as empty; what is kept may begin or end inside a
    character.  Rows that repeat both id and text are copies of each other.
    """
    if length < SHORT + SPAN:
        raise ValueError(f"length must be {SHORT + SPAN} at least")
    ship_package(docs.sparkSession)
    shared_dir(docs.sparkSession)
    # The text stands apart from the other columns, so that it is shuffled once.
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("others")
    # Equal rows share a key; their stretches are counted for each of them.
    keyed = docs.select(F.xxhash64("doc_id", F.coalesce("text", F.lit(""))).alias("key"), "text", others)
    runs = repeated_runs(keyed, length)
    text = F.coalesce("text", F.lit(""))
    doc = F.struct(*[F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in docs.columns]).alias("doc")

    @F.pandas_udf("struct<kept: binary, runs: array<struct<start: int, end: int>>>")
    def without(text: pd.Series, runs: pd.Series) -> pd.DataFrame:
        out = []
        for t, r in zip(text, runs):
            kept, merged = cut(t.encode(), [] if r is None else [(x["start"], x["end"]) for x in r])
            out.append((kept, [{"start": a, "end": b} for a, b in merged]))
        return pd.DataFrame(out, columns=["kept", "runs"])

    return (keyed.join(runs, "key", "left")
            .select(doc, F.octet_length(text).cast("long").alias("n_bytes"), without(text, "runs").alias("cut"))
            .select("doc", "n_bytes", "cut.runs", "cut.kept"))
