"""Near-duplicate documents with a MinHash LSH forest.

A document's set holds its distinct word shingles.  Documents with equal sets
form a class, and one stands for all.  Each class gets a signature of 64
minimum hashes.  A tree of the forest is an order: all classes sorted by the
signature, read from a place of the tree's own.  Similar sets share long
prefixes in some of the orders, so a class's candidates are its neighbours there
that share at least three values.  In sparse regions all of them are reached; in
dense ones only those with the longest common prefixes stand within reach.

Each class is compared with its most similar neighbours first.  That joins most near
copies, as a few links per class connect a dense region.  Every link is confirmed on
the full sets.  Groups are connected components of links.

Sets that are similar enough share one of their rarest shingles.  So for each of these,
classes with candidates are then compared with one class of the largest group that has
it.  Only what is still apart after that is compared in pairs, and no link between them
is missed, however dense the region.  Pairs that a longer sketch shows to be too different
are left out, so that few full sets have to be brought together.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carlake.llm.rolling import Stretches, mix
from carlake.llm.shipping import ship_package
from carlake.operators.graph import TASK_EDGES, connected_components, packed
from carlake.operators.joins import broadcast_if_small, mark_possible_matches
from carlake.plans.workspace import shared_dir

VALUES = 64
#: Values of the sketch, a byte each.
SKETCH = 256
TREES = 16
#: Values that candidates share in an order at least; four have both their bytes in a label.
DEPTH = 3
#: Where the first byte of each value stands in a label.
_VALUE_BYTES = np.r_[0:8:2, 8:VALUES + 4]
#: Neighbours looked at on each side.
REACH = 64
#: Bits of a shingle's hash by which its frequency is looked up.
COUNTED = 20
#: These counts travel in so many rows.
COUNT_ROWS = 1024
#: Sets that a Python process handles at once.
SETS = 500
#: Most similar neighbours with which a class is compared first.
FIRST = 2
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_SEEDS = np.random.default_rng(7).integers(1, 1 << 62, VALUES + SKETCH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a shorter text is one shingle as a whole."""
    data = (text or "").encode().lower()  # lowers A-Z alone
    spans = np.array([m.span() for m in _WORD.finditer(data)], dtype=np.int64).reshape(-1, 2)
    if not len(spans):
        return np.empty(0, np.uint64)
    h = Stretches(data).hash(spans[:, 0], spans[:, 1])
    take = min(words, len(h))
    out = np.full(len(h) - take + 1, take, dtype=np.uint64)
    for i in range(take):
        out = mix(out * np.uint64(0xD6E8FEB86659FD93) + h[i:len(h) - take + 1 + i])
    return np.unique(out)


def _minima(shingles: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The minimum hash for each seed, mixed."""
    parts = [(shingles[i:i + 512, None] * seeds).min(axis=0) for i in range(0, len(shingles), 512)]
    return mix(np.min(parts, axis=0))


def _signature(shingles: np.ndarray) -> bytes:
    """The 64 minimum hashes: two bytes of each, then the first byte of each once more."""
    values = (_minima(shingles, _SEEDS[:VALUES]) >> np.uint64(48)).astype(">u2")
    return values.tobytes() + (values >> 8).astype(np.uint8).tobytes()


def _sketch(shingles: np.ndarray) -> bytes:
    """256 further minimum hashes, one byte each."""
    return (_minima(shingles, _SEEDS[VALUES:]) >> np.uint64(56)).astype(np.uint8).tobytes()


def _describe(words: int):
    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for key, text in zip(frame["id"], frame["text"]):
                s = shingle_set(text, words)
                # Two sums over differently mixed hashes name the set.
                same = (mix(s).sum(dtype=np.uint64), mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))
                rows.append((key, len(s), b"".join(x.tobytes() for x in same), _signature(s) if len(s) else None))
            yield pd.DataFrame(rows, columns=["id", "n", "same", "signature"])
    return describe


def _orders(classes: DataFrame) -> DataFrame:
    """A row per class and tree, dealt and sorted by the signature as that tree reads it.

    Rows whose leading values no other class has in that order are left out, but for a few.
    """
    def turned(tree: int) -> Column:
        """Four values with both bytes, then the first bytes of all others."""
        at = 4 * tree  # the first value
        return F.concat(F.substring("signature", 1 + 2 * at, 8), F.substring("signature", 1 + 2 * VALUES + at + 4, VALUES - at - 4),
                        F.substring("signature", 1 + 2 * VALUES, at))

    def start(tree: int) -> Column:
        return F.xxhash64(F.lit(tree), F.substring("signature", 1 + 8 * tree, 2 * DEPTH))

    shared = classes.select(F.explode(F.array(*[start(t) for t in range(TREES)])).alias("start")).groupBy("start").agg(
        F.count(F.lit(1)).alias("classes")).where("classes > 1").select("start")
    labels = F.array(*[F.struct(F.lit(t).cast("byte").alias("tree"), start(t).alias("start"), turned(t).alias("label"))
                       for t in range(TREES)])
    rows = classes.select("id", "n", F.explode(labels).alias("order")).select("order.*", "id", "n")
    return (mark_possible_matches(rows, ["start"], shared).where("possible").select("tree", "label", "id", "n")
            .repartitionByRange("tree", "label").sortWithinPartitions("tree", "label"))


def _neighbours(threshold: float):
    """For each class of a sorted stream its most similar neighbours: ``id``, ``other`` and how ``alike`` they are.

    A class that may have candidates out of reach is its own neighbour as well, the least alike.
    """
    least = threshold - 0.2  # four standard deviations of an estimate from 64 values

    def pairs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept, seen = None, 0
        for frame in frames:
            if not len(frame):
                continue
            fresh = 0 if kept is None else len(kept)
            frame = frame if kept is None else pd.concat([kept, frame], ignore_index=True)
            kept = frame.tail(REACH + 1)
            tree = frame["tree"].to_numpy()
            labels = np.frombuffer(b"".join(frame["label"]), dtype=np.uint8).reshape(-1, VALUES + 4)
            starts, values = labels[:, :2 * DEPTH], labels[:, _VALUE_BYTES]
            ids, n = frame["id"].to_numpy(), frame["n"].to_numpy()
            if not seen:
                first = tree[0], starts[0].copy()
            # The first ones may have candidates in the partition before.
            edge = np.arange(fresh, min(len(frame), fresh + max(0, REACH - seen)))
            crowded = [edge[(tree[edge] == first[0]) & (starts[edge] == first[1]).all(axis=1)]]
            seen += len(frame) - fresh
            left, right, like = [], [], []
            at = np.arange(fresh or 1, len(frame))
            for back in range(1, REACH + 2):
                at = at[at >= back]
                at = at[(tree[at] == tree[at - back]) & (starts[at] == starts[at - back]).all(axis=1)]
                if not len(at):
                    break
                if back > REACH:
                    crowded += [at - back, at]
                    break
                a, b = at - back, at
                fit = np.minimum(n[a], n[b]) >= threshold * np.maximum(n[a], n[b])
                a, b = a[fit], b[fit]
                same = (values[a] == values[b]).mean(axis=1)
                near = same >= least
                left.append(a[near])
                right.append(b[near])
                like.append(same[near])
            own = np.unique(ids[np.concatenate(crowded)])
            yield pd.DataFrame({"id": own, "other": own, "alike": 0.0})
            if left:
                a, b, like = map(np.concatenate, (left, right, like))
                both = pd.DataFrame({"id": ids[np.r_[a, b]], "other": ids[np.r_[b, a]], "alike": np.r_[like, like]})
                yield both.sort_values("alike", ascending=False, kind="stable").groupby("id").head(FIRST)
        if kept is not None:  # the last ones may have candidates in the next partition
            runs = [(tree, label[:2 * DEPTH]) for tree, label in zip(kept["tree"], kept["label"])]
            own = kept["id"][[run == runs[-1] for run in runs]].unique()
            yield pd.DataFrame({"id": own, "other": own, "alike": 0.0})
    return pairs


@contextmanager
def _few_at_once(spark: SparkSession) -> Iterator[None]:
    """Jobs that run meanwhile send few rows at once to Python.

    Spark counts the rows of a batch, not their bytes, and holds texts and sets outside its heap.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name, None)
    if before is None or not 0 < int(before) <= SETS:
        spark.conf.set(name, str(SETS))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def _computed(df: DataFrame, task_rows: int = TASK_EDGES) -> DataFrame:
    """``packed``, for what Python makes of texts or sets."""
    with _few_at_once(df.sparkSession):
        return packed(df, task_rows)


def _slices(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows, few at a time, so that what is made of them takes little memory."""
    for frame in frames:
        for start in range(0, len(frame), SETS):
            yield frame.iloc[start:start + SETS]


def _rare_shingles(sets: DataFrame, parts: DataFrame, threshold: float) -> DataFrame:
    """The rarest shingles of each set: ``shingle``, its ``place`` among them, set size ``n``, ``id`` and ``part``.

    Of two similar sets with their shingles in one order, the first fifth of each (at
    a threshold of 0.8) holds a common one.  With the rarest first, few others do.
    Nearly all shingles that stand in one part only are left out.
    """
    percent, shift = round(threshold * 100), np.uint64(64 - COUNTED)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << COUNTED, np.int64)
        for frame in _slices(frames):
            slots = np.frombuffer(b"".join(frame["set"]), np.uint64) >> shift
            total += np.bincount(slots.astype(np.int64), minlength=len(total))
        yield pd.DataFrame({"part": range(COUNT_ROWS), "counts": [c.tobytes() for c in np.split(total, COUNT_ROWS)]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, np.int64) for c in rows["counts"])
        return pd.DataFrame({"part": rows["part"].iloc[:1], "counts": [total.tobytes()]})

    with _few_at_once(sets.sparkSession):
        counts = sets.select("set").mapInPandas(count, "part int, counts binary").groupBy("part").applyInPandas(
            add, "part int, counts binary").toArrow().sort_by("part")  # of fixed size
    often = np.frombuffer(b"".join(counts["counts"].to_pylist()), np.int64)
    # A single set's shingles link nothing.
    often = np.where(often > 1, often, 0) if len(often) else np.zeros(1 << COUNTED, np.int64)
    shared = sets.sparkSession.sparkContext.broadcast(often)

    def rarest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _slices(frames):
            out = []
            for key, data in zip(frame["id"], frame["set"]):
                s = np.frombuffer(data, np.uint64)
                take = len(s) - -(-percent * len(s) // 100) + 1
                count = shared.value[s >> shift]
                first = np.lexsort((s, count))[:take]
                alone = int((count[first] == 0).sum())  # these come first; what no other set has links nothing
                out.append((key, len(s), alone, s[first[alone:]].view(np.int64)))
            yield pd.DataFrame(out, columns=["id", "n", "alone", "shingles"])

    # The shingles of a set stay in one row until its part is known.
    lists = _computed(sets.select("id", "set").mapInPandas(rarest, "id long, n long, alone long, shingles array<long>").join(
        parts, "id"), 10_000)
    rare = lists.select("id", "n", "part", "alone", F.posexplode("shingles").alias("at", "shingle")).select(
        "shingle", (F.col("alone") + F.col("at")).alias("place"), "n", "id", "part")
    several = rare.groupBy("shingle").agg((F.min("part") < F.max("part")).alias("several")).where("several").select("shingle")
    return mark_possible_matches(rare, ["shingle"], several).where("possible").drop("possible")


def _apart(rare: DataFrame) -> DataFrame:
    """Rows of ``rare`` whose shingle stands in several parts, with the part that has most sets, ``home``, and one set ``there``."""
    several = (rare.groupBy("shingle", "part").agg(F.count(F.lit(1)).alias("rows"), F.min("id").alias("id"))
               .groupBy("shingle").agg(F.max(F.struct("rows", "part", "id")).alias("home"), F.count(F.lit(1)).alias("parts"))
               .where("parts > 1").select("shingle", F.col("home.part").alias("home"), F.col("home.id").alias("there")))
    return packed(rare.join(several, "shingle"))


def _with_home(rows: DataFrame) -> DataFrame:
    """Each set with one of the largest other part that shares a rare shingle: a pair per set and shingle at most."""
    return rows.where("part <> home").select(
        F.least("id", "there").alias("a"), F.greatest("id", "there").alias("b")).distinct()


def _sharing_rare(rows: DataFrame, threshold: float) -> DataFrame:
    """Pairs from different parts that share a rare shingle and may be similar enough."""
    percent = round(threshold * 100)
    # Members of a shingle's largest part are compared with the others only.
    x, y = rows.where("part <> home").alias("x"), rows.alias("y")
    # The most shingles that can be common if this is the first one.
    most = F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place"))
    return x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.part") != F.col("y.part"))
                  & ((F.col("y.part") == F.col("x.home")) | (F.col("x.id") < F.col("y.id")))
                  & (most * (100 + percent) >= percent * (F.col("x.n") + F.col("y.n")))).select(
        F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def _compared(pairs: DataFrame, sets: DataFrame, column: str, alike: Callable[[bytes, bytes], bool]) -> DataFrame:
    """The pairs for which ``alike`` holds between the two values of a column of ``sets``."""
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([alike(x, y) for x, y in zip(a, b)], dtype=bool)

    def side(name: str) -> DataFrame:
        """The values for one side of the pairs; others needn't be shuffled."""
        some = mark_possible_matches(sets.select("id", column), ["id"], pairs.select(name)).where("possible")
        return some.select(F.col("id").alias(name), F.col(column).alias(f"value_{name}"))

    test = F.pandas_udf(compare, "boolean")
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    return both.where(test("value_a", "value_b")).select("a", "b")


def _confirmed(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    percent = round(threshold * 100)

    def alike(a: bytes, b: bytes) -> bool:
        x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
        shared = len(np.intersect1d(x, y, assume_unique=True))
        return 100 * shared >= percent * (len(x) + len(y) - shared)

    return _compared(pairs, sets, "set", alike)


def _likely(pairs: DataFrame, sets: DataFrame, threshold: float, margin: float = 0.1) -> DataFrame:
    """The pairs that their sketches don't rule out; a standard deviation is 0.025."""
    return _compared(pairs, sets, "sketch", lambda a, b: (
        np.frombuffer(a, np.uint8) == np.frombuffer(b, np.uint8)).mean() >= threshold - margin)


def _joined(parts: DataFrame, links: DataFrame) -> DataFrame:
    """``parts`` (``id``, ``part``) after links between them; only the parts themselves form a graph."""
    ends = links.join(parts.select(F.col("id").alias("a"), F.col("part").alias("part_a")), "a").join(
        parts.select(F.col("id").alias("b"), F.col("part").alias("part_b")), "b")
    merged = connected_components(parts.select(F.col("part").alias("id")), packed(ends.select(
        F.col("part_a").alias("a"), F.col("part_b").alias("b"))))
    return packed(parts.join(merged.select(F.col("id").alias("part"), "component"), "part").select(
        "id", F.col("component").alias("part")))


def group_documents(docs: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """``doc_id``, ``n_shingles`` (set size) and ``component_id`` of every row.

    Two documents are linked if their shared shingles are at least
    ``threshold`` of all shingles of both.  ``component_id`` is the smallest id
    that can be reached over links.  A text without words has an empty set and no
    links; a shorter one is a single shingle.  Rows without an id are on their
    own, with a null component.  Rows that repeat an id share a group.
    """
    ship_package(docs.sparkSession)
    shared_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    described = _computed(texts.mapInPandas(
        _describe(words), "id long, n long, same binary, signature binary"), 200_000)
    named = described.where(F.col("id").isNotNull() & (F.col("n") > 0))
    # Of rows that repeat an id, each set is a class; links through the id join them.
    # Most sets occur once, and their signatures needn't be shuffled.
    repeated = named.groupBy("same").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("same")
    marked = mark_possible_matches(named, ["same"], repeated)
    single, copies = marked.where("NOT possible"), marked.where("possible")
    firsts = copies.groupBy("same").agg(*[F.min(c).alias(c) for c in ("id", "n", "signature")])
    classes = packed(single.select("id", "n", "signature").union(firsts.select("id", "n", "signature")), 200_000)
    members = packed(single.select("id", F.col("id").alias("first")).union(
        copies.select("id", "same").join(firsts.select("same", F.col("id").alias("first")), "same").select("id", "first")))

    best = F.slice(F.sort_array(F.collect_set(F.struct("alike", "other")), asc=False), 1, FIRST)  # of a few per tree
    found = packed(_orders(classes).mapInPandas(_neighbours(threshold), "id long, other long, alike double")
                   .groupBy("id").agg(best.alias("best")))
    touched = found.select("id")
    pairs = packed(found.select("id", F.explode("best.other").alias("other")).where("id <> other").select(
        F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct())

    def hashes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _slices(frames):
            found = [shingle_set(t, words) for t in frame["text"]]
            yield pd.DataFrame({"id": frame["id"], "set": [s.tobytes() for s in found],
                                "sketch": [_sketch(s) if len(s) else None for s in found]})

    # Most texts have no candidates.  The few that are taken for one with candidates do no harm.
    wanted = mark_possible_matches(texts, ["id"], touched).where("possible").drop("possible")
    sets = _computed(wanted.mapInPandas(hashes, "id long, set binary, sketch binary").where("sketch IS NOT NULL"), 10_000)
    links = _computed(_confirmed(_computed(_likely(pairs, sets, threshold, margin=0.125)), sets, threshold))
    parts = packed(connected_components(touched, links).withColumnRenamed("component", "part"))
    rare = _apart(packed(_rare_shingles(sets, parts, threshold)))
    near = packed(_with_home(rare).join(pairs, ["a", "b"], "left_anti"))
    near = _computed(_likely(near, sets, threshold))
    parts = _joined(parts, _computed(_confirmed(near, sets, threshold)))
    # After further links only shingles that stood in several parts still can.
    rare = _apart(rare.select("shingle", "place", "n", "id").join(parts, "id"))
    rest = _computed(_likely(packed(_sharing_rare(rare, threshold)), sets, threshold))
    parts = _joined(parts, _computed(_confirmed(rest, sets, threshold)))

    # Rows that repeat an id with different sets link their classes.
    several = members.groupBy("id").agg(F.min("first").alias("a"), F.max("first").alias("b")).where("a <> b")
    through = members.join(several.select("id", "a"), "id").where("first <> a").select("a", F.col("first").alias("b"))
    groups = packed(classes.select("id").distinct().join(parts, "id", "left").select(
        "id", F.coalesce("part", "id").alias("part")))
    groups = _joined(groups, packed(through)).withColumnRenamed("id", "first")
    component = members.join(groups, "first").select("id", F.col("part").alias("component")).distinct()
    return (described.select("id", "n").join(component, "id", "left")
            .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """One document of each group, that with the smallest id; rows without an id all stay.

    Of rows that repeat an id, all are kept or none.
    """
    groups = group_documents(docs, words, threshold)
    dropped = groups.where(F.col("component_id") != F.col("doc_id")).select(F.col("doc_id").alias("copy")).distinct()
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    return rows.join(broadcast_if_small(dropped), F.col("doc.doc_id") == F.col("copy"), "left_anti").select("doc.*")
