"""Toxicity scores from a support vector machine over a subsequence kernel.

Two words are alike if they share many letter triples in the same order, even
with other letters between them; each skipped letter lowers a triple's weight.
So an insult is recognised with letters added, and an inflected form of one by
the stem.  The machine is trained with Nyström features: a word is described by
its kernel values to a set of landmark words.  As these values are linear in the
word's triples, the trained machine folds into one weight per triple.

Training needs no marks on single words.  The sentences of labelled texts are
split into words and stems; those that stand in toxic texts far more often than
chance allows are the positive examples, frequent, random and hard strings of
other texts the negative ones.

A single word that resembles an insult may stand in any long text by chance, while
toxic texts hold several.  So a text's probability comes from three measures, its
worst word, its number of insulting words and its length, through a logistic curve.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carlake.llm.shipping import ship_package
from carlake.plans.workspace import shared_dir

SIGNS = 32
DECAY = 0.6
#: Distances between neighbouring letters of a triple.
GAPS = [(a, b) for a in (1, 2, 3) for b in (1, 2, 3) if a + b <= 5]
_SPACED = re.compile(r"(?<!\S)\S(?:\s\S(?!\S)){2,}")
_CACHED = 400_000
#: Texts whose words are in memory at once.
BLOCK = 250
#: Letters of a word's stem, which is scored as well as the word.
STEM = 5
#: Insults stand in at least so many times the share of toxic texts as of others.
LIFT = 10


def words_of(text: str) -> set[str]:
    """The distinct words; letters set apart by single blanks count as one word as well."""
    text = text.lower()
    words = set(text.split())
    for spaced in _SPACED.findall(text):
        words.add("".join(spaced.split()))
    return words


def _triples(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All triples of the words: owner, code and weight, the weights of a word normed to 1."""
    letters = ["".join(filter(str.isalnum, w)) for w in words]
    sizes = np.array([len(w) + 2 for w in letters])
    points = np.frombuffer("".join(f" {w} " for w in letters).encode("utf-32-le"), dtype=np.uint32)
    signs = np.where((points >= 97) & (points <= 122), points - 96, 27 + points % 5)
    signs = np.where(points == 32, 0, signs).astype(np.int64)
    owner = np.repeat(np.arange(len(words)), sizes)
    owners, codes, weights = [], [], []
    for a, b in GAPS:
        if len(signs) <= a + b:
            continue
        same = owner[:-(a + b)] == owner[a + b:]
        code = (signs[:-(a + b)] * SIGNS + signs[a:len(signs) - b]) * SIGNS + signs[a + b:]
        owners.append(owner[:-(a + b)][same])
        codes.append(code[same])
        weights.append(np.full(same.sum(), DECAY ** (a + b - 2)))
    if not owners:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    owner, code, weight = map(np.concatenate, (owners, codes, weights))
    norm = np.sqrt(np.bincount(owner, weight ** 2, minlength=len(words)))
    return owner, code, weight / norm[owner]


class ToxicityModel:
    """One weight per triple, an offset, and the logistic curve for whole texts.

    The curve has a constant and a factor for each of a text's measures.
    """

    def __init__(self, weights: np.ndarray, offset: float, curve: tuple[float, ...] = (0.0, 4.0, 0.0, 0.0)):
        self.weights, self.offset, self.curve = weights, offset, curve
        self._known: dict[str, float] = {}

    def __reduce__(self):
        return ToxicityModel, (self.weights, self.offset, self.curve)

    def score_words(self, words: list[str]) -> np.ndarray:
        owner, code, weight = _triples(words)
        return np.bincount(owner, weight * self.weights[code], minlength=len(words)) + self.offset

    def measure(self, texts: list[str | None]) -> np.ndarray:
        """For each text its highest word score, and its numbers of insulting and of all distinct words.

        Without words the highest score is -1.
        """
        blocks = [self._measure_block(texts[i:i + BLOCK]) for i in range(0, len(texts), BLOCK)]
        return np.concatenate(blocks) if blocks else np.zeros((0, 3))

    def _measure_block(self, texts: list[str | None]) -> np.ndarray:
        per_text = [words_of(t or "") for t in texts]
        if len(self._known) > _CACHED:
            self._known.clear()
        new = list({w for words in per_text for w in words if w not in self._known})
        for i in range(0, len(new), 20_000):
            part = new[i:i + 20_000]
            scores = np.maximum(self.score_words(part), self.score_words([w[:STEM] for w in part]))
            self._known.update(zip(part, scores.tolist()))
        out = np.zeros((len(texts), 3))
        for i, words in enumerate(per_text):
            scores = [self._known[w] for w in words]
            out[i] = max(scores, default=-1.0), sum(x > 0 for x in scores), len(scores)
        return out

    def probabilities(self, measures: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_curve_terms(measures) @ np.array(self.curve), -30, 30)))


def _curve_terms(measures: np.ndarray) -> np.ndarray:
    worst, insults, words = measures.T
    return np.column_stack([np.ones(len(worst)), worst, np.log1p(insults), np.log(words + 20)])


def _train_words(positive: list[str], negative: list[str], landmarks: int, seed: int) -> ToxicityModel:
    rng = np.random.default_rng(seed)
    some = lambda words: [words[i] for i in rng.permutation(len(words))[:landmarks // 2]]
    marks = some(positive) + some(negative)
    owner, code, weight = _triples(marks)
    by_triple = np.zeros((SIGNS ** 3, len(marks)), dtype=np.float32)
    np.add.at(by_triple, (code, owner), weight)

    def kernel(words: list[str]) -> np.ndarray:
        out = np.zeros((len(words), len(marks)))
        for i in range(0, len(words), 200):
            o, c, w = _triples(words[i:i + 200])
            np.add.at(out, i + o, by_triple[c] * w[:, None])
        return out

    values, vectors = np.linalg.eigh(kernel(marks))
    good = values > 1e-3 * values.max()
    whiten = vectors[:, good] / np.sqrt(values[good])
    x = kernel(positive + negative) @ whiten
    y = np.r_[np.ones(len(positive)), -np.ones(len(negative))]
    each = np.where(y > 0, 0.5 / len(positive), 0.5 / len(negative))
    w, b = np.zeros(x.shape[1]), 0.0
    for step in range(1, 4001):  # subgradient descent on the hinge loss
        inside = (y * (x @ w + b) < 1) * each * y
        rate = 20 / (20 + step)
        w += rate * (10 * inside @ x - 0.004 * w)
        b += rate * 2 * inside.sum()
    return ToxicityModel((by_triple @ (whiten @ w)).astype(np.float64), float(b))


def learn_toxicity(labelled: DataFrame, max_rows: int = 20_000, max_words: int = 3000,
                   landmarks: int = 400, seed: int = 5) -> ToxicityModel:
    """Learn from ``text`` and ``toxic`` (0 or 1); rows missing either are left out.

    Uses a hashed sample of about ``max_rows`` texts, whole.  Words are counted
    on the executors; the driver gets ``max_words`` positive and up to three times
    as many negative strings, and one score per sampled text.
    """
    shared_dir(labelled.sparkSession)
    rows = labelled.where(F.col("toxic").isNotNull() & F.col("text").isNotNull()).select("text", "toxic")
    total = rows.count()
    coin = F.shiftrightunsigned(F.xxhash64("text"), 11) / F.lit(float(1 << 53))
    rows = rows.where(coin < min(1.0, max_rows / max(total, 1)))
    # Copies are no further evidence.  The sample has a fixed size and is read several times
    # below; stored, it spares joining and shuffling the texts of ``labelled`` each time.
    rows = rows.dropDuplicates(["text"]).checkpoint()
    sizes = dict(rows.groupBy("toxic").count().collect())
    if not sizes.get(0) or not sizes.get(1):
        return ToxicityModel(np.zeros(SIGNS ** 3), -1.0)
    counts = _string_counts(rows, sizes[1] / (sizes[0] + sizes[1])).checkpoint()
    needed = math.log(max(counts.count(), 1)) + 2  # so that chance marks hardly any string
    often = F.col("bad") * sizes[0] >= LIFT * F.col("fine") * sizes[1]
    insults = _first(counts.where((F.col("evidence") >= needed) & often), F.desc("evidence"), max_words)
    clean = counts.where((F.col("fine") > 0) & ~often)
    usual = _first(clean, F.desc("fine"), max_words) + _first(clean, F.xxhash64("string"), max_words)
    if not insults or not usual:
        return ToxicityModel(np.zeros(SIGNS ** 3), -1.0)
    model = _train_words(insults, sorted(set(usual)), landmarks, seed)
    # Once more, with the clean strings that came out worst.
    scored = score_texts(clean.select(F.col("string").alias("text")), model)
    worst = _first(scored.select(F.col("doc.text").alias("string"), "worst"), F.desc("worst"), max_words)
    model = _train_words(insults, sorted({*usual, *worst}), landmarks, seed)
    seen = score_texts(rows, model).select("doc.toxic", "worst", "insults", "words").toPandas()
    return _fit_curve(model, seen)


def _string_counts(rows: DataFrame, rate: float) -> DataFrame:
    """How many toxic and other sentences hold each word or stem, and the evidence for an insult.

    Near copies of a text repeat its sentences, and a rare word in all of them is
    no insult for that.  So a sentence of toxic texts counts once, however many
    share it, and for less if most of the other sentences there are shared too:
    each text adds at most its own worth, the median over its sentences of one by
    the number of toxic texts that hold them.

    The evidence is the log-likelihood gain of the string's own share of toxic
    sentences over ``rate``; 0 where that share isn't higher.
    """
    parts = rows.select("toxic", F.xxhash64("text").alias("id"), F.explode(F.array_distinct(
        F.split(F.lower("text"), r"(?<=[.!?])\s+|\n"))).alias("part"))
    toxic = parts.where("toxic = 1")
    shared = toxic.join(toxic.groupBy("part").agg((1 / F.count(F.lit(1))).alias("share")), "part")
    worth = F.median("share").over(Window.partitionBy("id"))
    bad = shared.select("part", F.least("share", worth).alias("bad"), F.lit(0).alias("fine"))
    fine = parts.where("toxic = 0").select("part", F.lit(0.0).alias("bad"), F.lit(1).alias("fine"))
    sentences = bad.union(fine).groupBy("part").agg(F.sum("bad").alias("bad"), F.max("fine").alias("fine"))
    words = F.transform(F.split("part", r"\s+"), lambda w: F.regexp_replace(w, r"[^\p{L}\p{N}]", ""))
    strings = sentences.select("bad", "fine", F.explode(F.array_distinct(
        F.concat(words, F.transform(words, lambda w: F.left(w, F.lit(STEM)))))).alias("string"))

    counts = strings.where(F.length("string") > 1).groupBy("string").agg(
        F.sum("bad").alias("bad"), F.sum("fine").alias("fine"))
    share = F.col("bad") / (F.col("bad") + F.col("fine"))
    gain = (F.col("bad") * F.log(share / rate)
            + F.when(F.col("fine") > 0, F.col("fine") * F.log((1 - share) / (1 - rate))).otherwise(0.0))
    return counts.withColumn("evidence", F.when(share > rate, gain).otherwise(0.0))


def _first(strings: DataFrame, order: Column, n: int) -> list[str]:
    return [r.string for r in strings.orderBy(order, "string").limit(n).collect()]


def _fit_curve(model: ToxicityModel, seen: pd.DataFrame) -> ToxicityModel:
    """Fit the logistic curve to the texts' measures by Newton's method, both classes weighing alike."""
    x, y = _curve_terms(seen[["worst", "insults", "words"]].to_numpy(float)), seen["toxic"].to_numpy()
    each = np.where(y > 0, 0.5 / y.sum(), 0.5 / (1 - y).sum())
    curve, ridge = np.zeros(x.shape[1]), 1e-3 * np.diag([0.0, 1.0, 1.0, 1.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        bend = (x * (each * p * (1 - p))[:, None]).T @ x + ridge + 1e-9 * np.eye(len(curve))
        curve = curve - np.linalg.solve(bend, x.T @ ((p - y) * each) + ridge @ curve)
    return ToxicityModel(model.weights, model.offset, tuple(curve.tolist()))


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Each row as struct ``doc`` with ``worst`` (its worst word's margin), ``insults`` and ``words``
    (numbers of distinct insulting words and of all) and ``score`` (0 to 1).

    Null, empty and wordless texts get the margin -1 and no words.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<worst: double, insults: long, words: long, score: double>")
    def score(text: pa.Array) -> pa.Array:
        found = shared.value.measure(text.to_pylist())
        worst, insults, words = found.T
        return pa.StructArray.from_arrays(
            [pa.array(worst), pa.array(insults.astype(np.int64)), pa.array(words.astype(np.int64)),
             pa.array(shared.value.probabilities(found))], ["worst", "insults", "words", "score"])

    doc = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    return docs.select(doc, score("text").alias("found")).select("doc", "found.*")
