"""Language identification with Bloom filters that hold one bit per language.

Each language has a set of typical four-byte n-grams.  The Bloom filters of up
to 64 languages share their slots: a slot is one machine word, with a bit for
each language.  Looking up an n-gram in both of its slots and combining them
gives the mask of all languages that contain it.  Per text, the bits are
counted for each language and the hits expected from false positives are taken
off.  The language with the most hits left wins.

N-grams are taken over UTF-8 bytes with A-Z lowered and everything in ASCII but
letters read as a blank, so case, digits and punctuation don't matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carlake.llm.shipping import ship_package

UNKNOWN = "und"
SLOT_BITS = 19
_FACTORS = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA77))
#: Bytes handled at once; a longer text makes a step of its own.
_STEP = 1 << 19


def _clean_bytes() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    table[65:91] += 32
    letters = (table >= 97) & (table <= 122)
    return np.where(letters | (np.arange(256) > 127), table, 32).astype(np.uint32)


_CLEAN = _clean_bytes()


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of the texts, and for each the index of its text."""
    sizes = np.array([len(t) for t in texts])
    b = _CLEAN[np.frombuffer(b"".join(texts), dtype=np.uint8)]
    if len(b) < 4:
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    codes = b[:-3] | b[1:-2] << 8 | b[2:-1] << 16 | b[3:] << 24
    owner = np.repeat(np.arange(len(texts)), sizes)
    keep = (owner[:-3] == owner[3:]) & ~((b[1:-2] == 32) & (b[2:-1] == 32))
    return codes[keep], owner[:-3][keep]


def _steps(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    start, size = 0, 0
    for i, t in enumerate(texts):
        size += len(t)
        if size >= _STEP:
            yield start, texts[start:i + 1]
            start, size = i + 1, 0
    if start < len(texts):
        yield start, texts[start:]


def _slots(codes: np.ndarray) -> list[np.ndarray]:
    return [(codes * f) >> np.uint32(32 - SLOT_BITS) for f in _FACTORS]


class LanguageFilters:
    """The shared filters, with each language's rate of false positives."""

    def __init__(self, grams: dict[str, np.ndarray]):
        self.languages = list(grams)
        self.groups = []
        for start in range(0, len(self.languages), 64):
            table = np.zeros(1 << SLOT_BITS, dtype=np.uint64)
            names = self.languages[start:start + 64]
            for bit, name in enumerate(names):
                for slot in _slots(grams[name]):
                    table[slot] |= np.uint64(1 << bit)
            filled = [float(np.mean((table >> np.uint64(b)) & np.uint64(1))) for b in range(len(names))]
            self.groups.append((table, [p ** len(_FACTORS) for p in filled]))

    def hits(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Corrected hits by text and language, and the texts' numbers of n-grams."""
        found = np.zeros((len(texts), len(self.languages)))
        total = np.zeros(len(texts))
        for start, part in _steps(texts):
            codes, owner = _grams(part)
            n = np.bincount(owner, minlength=len(part))
            total[start:start + len(part)] = n
            column = 0
            first, second = _slots(codes)
            for table, wrong in self.groups:
                masks = table[first] & table[second]
                for bit, rate in enumerate(wrong):
                    got = np.bincount(owner[(masks >> np.uint64(bit)) & np.uint64(1) == 1], minlength=len(part))
                    found[start:start + len(part), column] = np.maximum(0, got - rate * n) / (1 - min(rate, 0.99))
                    column += 1
        return found, total


def learn_filters(labelled: DataFrame, rows_per_language: int = 5000,
                  grams_per_language: int = 20000) -> LanguageFilters:
    """Learn the filters from ``text`` and ``lang``; rows missing either are left out.

    Counts n-grams over a hashed sample of about ``rows_per_language`` rows for
    each language and keeps the ``grams_per_language`` most frequent ones that
    are at least an eighth as frequent there as in any other language.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}  # a row per language
    if not counts:
        return LanguageFilters({})
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, rows_per_language / n))])
    coin = F.shiftrightunsigned(F.xxhash64("text"), 11) / F.lit(float(1 << 53))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, own in frame.groupby("lang"):
                for _, part in _steps([t.encode() for t in own["text"]]):
                    codes, n = np.unique(_grams(part)[0], return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": codes.astype(np.int64), "n": n})

    grams = (rows.where(coin < share[F.col("lang")]).mapInPandas(count, "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    rate = F.col("n") / F.sum("n").over(Window.partitionBy("lang"))
    best = F.max("rate").over(Window.partitionBy("gram"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    kept = (grams.where(F.col("n") > 1).withColumn("rate", rate).withColumn("best", best)
            .where(F.col("rate") * 8 >= F.col("best")).withColumn("rank", rank)
            .where(F.col("rank") <= grams_per_language).select("lang", "gram").toPandas())
    by = dict(list(kept.groupby("lang")["gram"]))
    return LanguageFilters({k: by[k].to_numpy().astype(np.uint32) if k in by else np.empty(0, np.uint32)
                            for k in sorted(counts, key=lambda k: (-counts[k], k))})


def has_letters(text: Column) -> Column:
    """Whether there is a letter of any script in the text; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Each row as struct ``doc`` with ``lang_pred``, ``score`` and ``known``.

    ``score`` is the winner's share of all languages' hits, ``known`` the share of
    the text's n-grams that the winner contains.  Texts that are null or have no
    letter get ``und`` and 0.  Without any hit, the most frequent language is taken.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    @F.arrow_udf("struct<lang: string, score: double, known: double>")
    def predict(text: pa.Array) -> pa.Array:
        model = shared.value
        texts = [t or b"" for t in text.cast(pa.binary()).to_pylist()]
        if not model.languages:
            return pa.array([{"lang": UNKNOWN, "score": 0.0, "known": 0.0}] * len(texts),
                            pa.struct([("lang", pa.string()), ("score", pa.float64()), ("known", pa.float64())]))
        found, total = model.hits(texts)
        best = found.argmax(axis=1)
        top = found[np.arange(len(texts)), best]
        return pa.StructArray.from_arrays(
            [pa.array([model.languages[i] for i in best], pa.string()),
             pa.array(top / np.maximum(found.sum(axis=1), 1e-9)),
             pa.array(np.minimum(1.0, top / np.maximum(total, 1)))], ["lang", "score", "known"])

    # Otherwise a filter on the result would look up every text once more.
    predict = predict.asNondeterministic()
    doc = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    return (docs.select(doc, has_letters(F.col("text")).alias("lettered"), predict("text").alias("guess"))
            .select("doc", F.when(F.col("lettered"), F.col("guess.lang")).otherwise(UNKNOWN).alias("lang_pred"),
                    *[F.when(F.col("lettered"), F.col(f"guess.{c}")).otherwise(0.0).alias(c)
                      for c in ("score", "known")]))
