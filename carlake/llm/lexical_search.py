"""Ranked search for the documents that share the most telling words with a query.

``build_index`` turns documents into an inverted index, ``search`` ranks all of them for
each query.  The index is cut into shards.  In a shard, each term has a list of postings
(document, occurrences) in compressed blocks.  With every block stand its best pairs of
occurrences and document length.  They give the exact largest score in the block for any
average length, so an index stays valid when others are added.

Search keeps the best documents found so far for each query (Block-Max MaxScore).  Terms
whose largest scores add up to less than the worst of these are not essential: a document
that has no other term of the query can't get in.  Only documents in the lists of essential
terms are candidates.  In the other lists, the best score of a candidate's block decides
whether the block is read at all.  The best of all partitions are merged at the end.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carlake.llm.shipping import ship_package
from carlake.operators.joins import broadcast_if_small
from carlake.plans.workspace import new_run_dir

#: Postings of a block.
BLOCK = 128
#: A shard ends at this many postings or documents.
SHARD_POSTINGS, SHARD_DOCS = 2_000_000, 1 << 16
#: Terms of all queries that are searched in one pass, about.
PASS_TERMS = 200_000
#: The rise of a term's score with its occurrences, and the share of the length in it.
LENGTH_SHARE = 75
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
#: Documents of a shard have a row without a term: ``best`` holds their lengths, ``data`` their ids.
INDEX_SCHEMA = "shard long, term string, block int, docs int, words long, last int, best binary, data binary"


def terms_of(text: str | None) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, A-Z lower-cased."""
    return (text or "").encode().translate(_LETTERS).split()


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values with seven bits a byte, and where each one ends."""
    size = 1 + sum((values >= 1 << bits).astype(np.int64) for bits in (7, 14, 21, 28))
    end = np.cumsum(size)
    out = np.zeros(end[-1] if len(end) else 0, np.uint8)
    for i in range(size.max(initial=0)):
        has = np.flatnonzero(size > i)
        out[end[has] - size[has] + i] = (values[has] >> (7 * i)) & 127 | ((size[has] > i + 1) * 128)
    return out, end


def decode(data: bytes) -> np.ndarray:
    """The values that ``encode`` wrote."""
    parts = np.frombuffer(data, np.uint8)
    first = np.r_[0, np.flatnonzero(parts < 128)[:-1] + 1]
    place = np.arange(len(parts)) - np.repeat(first, np.diff(np.r_[first, len(parts)]))
    return np.add.reduceat((parts & 127).astype(np.int64) << (7 * place), first)


class _Vocabulary(dict):
    """Numbers terms in the order they are asked for."""

    def __missing__(self, term: bytes) -> int:
        self[term] = number = len(self)
        return number


def _shard_rows(shard: int, ids: list[int], lengths: list[int], vocabulary: _Vocabulary,
                terms: list[np.ndarray], times: list[np.ndarray]) -> Iterator[pd.DataFrame]:
    """The rows of one shard: its documents, then every block of postings."""
    size = np.array(lengths, np.int64)
    yield pd.DataFrame([(shard, None, 0, len(ids), int(size.sum()), len(ids) - 1, size.astype("<i8").tobytes(),
                         np.array(ids, "<i8").tobytes())], columns=_COLUMNS)
    doc = np.repeat(np.arange(len(ids)), [len(t) for t in terms])
    term, tf = np.concatenate(terms), np.concatenate(times)
    order = np.argsort(term, kind="stable")
    term, doc, tf = term[order], doc[order], tf[order]
    place = np.arange(len(term))
    block = (place - np.searchsorted(term, term)) // BLOCK
    first = np.flatnonzero(np.r_[True, (np.diff(term) != 0) | (np.diff(block) != 0)])
    end = np.r_[first[1:], len(term)]
    # Each block starts anew with a document's number; the others follow as differences.
    step = np.diff(doc, prepend=0)
    step[first] = doc[first]
    data, ends = encode(np.column_stack([step, tf]).ravel())
    cuts = np.r_[0, ends[2 * end - 1]]
    # The best pairs: no other of the block has as many occurrences in as short a document.
    number = np.repeat(np.arange(len(first)), end - first)
    ranked = np.lexsort((size[doc], -tf, number))
    least = np.minimum.accumulate(size[doc[ranked]] - number[ranked] * (size.max() + 1))
    keep = ranked[np.r_[True, least[1:] < least[:-1]]]
    pairs = np.column_stack([tf[keep], size[doc[keep]]]).astype("<i8")
    pair_cuts = np.searchsorted(number[keep], np.arange(len(first) + 1))
    names = np.array([t.decode() for t in vocabulary], dtype=object)
    for i in range(0, len(first), 50_000):
        at = np.arange(i, min(i + 50_000, len(first)))
        yield pd.DataFrame({
            "shard": shard, "term": names[term[first[at]]], "block": block[first[at]], "docs": end[at] - first[at],
            "words": 0, "last": doc[end[at] - 1],
            "best": [pairs[pair_cuts[j]:pair_cuts[j + 1]].tobytes() for j in at],
            "data": [data[cuts[j]:cuts[j + 1]].tobytes() for j in at]})


_COLUMNS = [c.split()[0] for c in INDEX_SCHEMA.split(", ")]


def _index(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    shard, postings = TaskContext.get().partitionId() << 24, 0
    ids, lengths, terms, times, vocabulary = [], [], [], [], _Vocabulary()
    for frame in frames:
        for key, text in zip(frame["doc_id"], frame["text"]):
            found = terms_of(text)
            if not found:
                continue
            counts = Counter(found)
            ids.append(key)
            lengths.append(len(found))
            terms.append(np.fromiter(map(vocabulary.__getitem__, counts), np.int64, len(counts)))
            times.append(np.fromiter(counts.values(), np.int64, len(counts)))
            postings += len(counts)
            if postings >= SHARD_POSTINGS or len(ids) == SHARD_DOCS:
                yield from _shard_rows(shard, ids, lengths, vocabulary, terms, times)
                shard, postings = shard + 1, 0
                ids, lengths, terms, times, vocabulary = [], [], [], [], _Vocabulary()
    if ids:
        yield from _shard_rows(shard, ids, lengths, vocabulary, terms, times)


def build_index(docs: DataFrame) -> DataFrame:
    """The index of all rows with a ``doc_id`` and at least one term.

    Write it as Parquet and search the written table: the shards follow from the
    partitions of ``docs``.  Rows that repeat an id are documents of their own.
    """
    ship_package(docs.sparkSession)
    rows = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInPandas(_index, INDEX_SCHEMA)


class _Scores:
    """What an occurrence of a term is worth in a document, but for the term's weight."""

    def __init__(self, documents: int, words: int):
        self._documents, self._words = documents, words

    def __call__(self, times: np.ndarray, length: np.ndarray) -> np.ndarray:
        m = 100 - LENGTH_SHARE + LENGTH_SHARE * length * self._documents // self._words
        return 1_000_000_000 * times // (1000 * times + 8 * m)


class _Postings:
    """A term's blocks in one shard."""

    def __init__(self, rows: pd.DataFrame, length: np.ndarray, score: _Scores):
        self._data, self._length, self._score = rows["data"].to_numpy(), length, score
        self._last = rows["last"].to_numpy()
        pairs = np.frombuffer(b"".join(rows["best"]), "<i8").reshape(-1, 2)
        starts = np.r_[0, np.cumsum([len(b) // 16 for b in rows["best"]])[:-1]]
        self._best = np.maximum.reduceat(score(pairs[:, 0], pairs[:, 1]), starts)
        self.best = int(self._best.max())
        self._docs = rows["docs"].to_numpy()
        self._all = None

    def _read(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        values = decode(b"".join(self._data[blocks])).reshape(-1, 2)
        size = self._docs[blocks]
        start = np.cumsum(size) - size
        doc = np.cumsum(values[:, 0])
        doc -= np.repeat(doc[start] - values[start, 0], size)
        return doc, self._score(values[:, 1], self._length[doc])

    def all(self) -> tuple[np.ndarray, np.ndarray]:
        """All documents with the term, and their scores."""
        if self._all is None:
            self._all = self._read(np.arange(len(self._data)))
        return self._all

    def best_near(self, docs: np.ndarray) -> np.ndarray:
        """The best score in the block where each document would stand."""
        return np.r_[self._best, 0][np.searchsorted(self._last, docs)]

    def at(self, docs: np.ndarray) -> np.ndarray:
        """The scores of these documents, 0 without the term; reads only the blocks they may be in."""
        out = np.zeros(len(docs), np.int64)
        blocks = np.unique(np.searchsorted(self._last, docs))
        blocks = blocks[blocks < len(self._last)]
        if len(blocks):
            found, score = self.all() if self._all is not None else self._read(blocks)
            place = np.minimum(np.searchsorted(found, docs), len(found) - 1)
            out = np.where(found[place] == docs, score[place], 0)
        return out


def _best_in_shard(terms: list[tuple[int, _Postings]], size: int, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a shard that may be among the ``k`` best, and their scores; ``least`` is the bar so far."""
    terms = sorted(terms, key=lambda t: t[0] * t[1].best)
    reach = np.cumsum([weight * postings.best for weight, postings in terms])  # of a term and all weaker ones
    weak = int(np.searchsorted(reach, least))
    if weak == len(terms):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    total = np.zeros(size, np.int64)
    for weight, postings in terms[weak:]:
        docs, score = postings.all()
        total[docs] += weight * score
    docs = np.flatnonzero(total)
    total = total[docs]
    for i in reversed(range(weak)):
        if len(docs) > k:  # what is added up so far raises the bar
            least = max(least, int(np.partition(total, len(total) - k)[-k]))
        weight, postings = terms[i]
        below = int(reach[i - 1]) if i else 0
        may = total + weight * postings.best_near(docs) + below >= least
        docs, total = docs[may], total[may]
        total = total + weight * postings.at(docs)
    return docs, total


def _by_shard(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of one shard at a time, from rows sorted by shard."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        for shard, rows in frame.groupby("shard", sort=False):
            if held and held[0]["shard"].iloc[0] != shard:
                yield pd.concat(held, ignore_index=True)
                held = []
            held.append(rows)
    if held:
        yield pd.concat(held, ignore_index=True)


def _rank(queries, score: _Scores, k: int):
    """Best documents of each query in a partition; ``queries`` is a broadcast list of ids and weights by term."""
    def rank(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = {query: (np.empty(0, np.int64), np.empty(0, np.int64)) for query, _ in queries.value}
        for rows in _by_shard(frames):
            head = rows["term"].isna()
            ids = np.frombuffer(rows.loc[head, "data"].iloc[0], "<i8")
            length = np.frombuffer(rows.loc[head, "best"].iloc[0], "<i8")
            lists = {t: _Postings(r, length, score) for t, r in rows[~head].groupby("term", sort=False)}
            for query, weights in queries.value:
                terms = [(w, lists[t]) for t, w in weights.items() if t in lists]
                known, had = best[query]
                docs, total = _best_in_shard(terms, len(ids), k, int(had[-1]) if len(had) == k else 1)
                if len(docs):
                    known, had = np.r_[known, ids[docs]], np.r_[had, total]
                    order = np.lexsort((known, -had))[:k]
                    best[query] = known[order], had[order]
        for query, (docs, total) in best.items():
            if len(docs):
                yield pd.DataFrame({"query": query, "doc_id": docs, "score": total})
    return rank


def _query_terms(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = [(query, t.decode(), n) for query, text in zip(frame["query"], frame["text"])
                for t, n in Counter(terms_of(text)).items()]
        yield pd.DataFrame(rows, columns=["query", "term", "times"])


def search(index: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each of ``items``: ``item_id``, ``rank``, ``doc_id``, ``score``.

    A term weighs more the fewer documents have it, and counts as often as it stands in the
    item.  In a document it counts more the oftener it occurs and the shorter the text is.
    Equal scores rank by ``doc_id``.  Items without a text or a known term have no rows.
    Items that repeat id and text count once; other texts with the same id are ranked on their own.

    ``index`` is a written table (see ``build_index``).  Items are searched in passes of about
    ``PASS_TERMS`` terms, so that memory doesn't grow with their number.
    """
    spark = index.sparkSession
    ship_package(spark)
    items = items.select("item_id", "text").distinct().withColumn("query", F.xxhash64("item_id", "text"))
    wanted = items.select("query", "text").mapInPandas(_query_terms, "query long, term string, times long")
    documents, words = index.where("term IS NULL").agg(F.sum("docs"), F.sum("words")).first()
    found = index.where("term IS NOT NULL").select("term", "docs").join(
        broadcast_if_small(wanted.select("term").distinct()), "term").groupBy("term").agg(F.sum("docs").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(documents) + 2).cast("double") / (2 * F.col("df") + 1)))
    path = new_run_dir(spark, "search-terms")
    wanted.join(found, "term").select("query", "term", (F.col("times") * weight).alias("weight")).where(
        "weight > 0").write.parquet(path)
    weights = spark.read.parquet(path)
    passes = -(-weights.count() // PASS_TERMS)

    results = new_run_dir(spark, "search-results")
    for i in range(max(passes, 1)):
        part = weights.where(F.pmod(F.xxhash64("query"), F.lit(max(passes, 1))) == i).toPandas()
        queries = [(int(q), dict(zip(rows["term"], rows["weight"]))) for q, rows in part.groupby("query")]
        shared = spark.sparkContext.broadcast(queries)
        terms = spark.createDataFrame(pd.DataFrame({"term": part["term"].unique()}), "term string")
        lists = index.join(broadcast_if_small(terms), "term", "left_semi").unionByName(index.where("term IS NULL"))
        ranked = lists.repartition("shard").sortWithinPartitions("shard", "term", "block").mapInPandas(
            _rank(shared, _Scores(documents or 0, words or 0), k), "query long, doc_id long, score long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).write.mode("append").parquet(results)
        shared.destroy()
    return spark.read.parquet(results).join(items.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")
