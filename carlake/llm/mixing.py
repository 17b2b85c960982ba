"""Mix sources to target weights by repeating or thinning whole documents.

The words of each source are summed, the wanted total is shared out by
weight, and each source gets a repetition rate: its target divided by its
size.  Every document is emitted ``floor(rate)`` times, plus one more time by
a coin seeded with its hash, whose probability is the rate's fraction.

A plain coin leaves a source with few long documents far from its target.
The coin's cut is therefore read off the words that lie below it: words are
counted per slice of the hash range, and the cut is placed where they reach
the missing amount.  It differs from the plain fraction only by sampling noise.

Null texts and texts without words have size 0 and follow their source's
rate.  A null source is a source of its own, ordered last.  Repeated rows
share a coin.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carlake.operators.joins import broadcast_if_small
from carlake.plans.workspace import shared_dir

WORD = r"[^\x20\x09-\x0D]+"
#: Slices of the hash range in which words are counted to place the cut.
SLICES = 1024


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    """The documents as one struct each, with size, source and a coin in [0, 1)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    coin = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", text), 11) / F.lit(float(1 << 53))
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                       F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
                       F.col("source").alias("origin"), coin.alias("coin"))


def source_rates(sized: DataFrame, weights: Sequence[float], total_ratio: float,
                 max_repeats: float) -> DataFrame:
    """Per source: size, target, whole copies of each document and the coin's cut.

    ``sized`` has ``origin``, ``size`` and ``coin``.  The result has one row per
    source; windows over all sources see no more than that.
    """
    slices = (sized.groupBy("origin", F.floor(F.col("coin") * SLICES).alias("slice"))
              .agg(F.sum("size").alias("words")))
    sources = slices.groupBy("origin").agg(F.sum("words").alias("source_size"))

    by_name = Window.orderBy(F.col("origin").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    most = F.col("source_size") * F.lit(float(max_repeats))
    sources = (sources.withColumn("weight", weight).withColumn("most", most)
               .withColumn("wanted", F.sum("source_size").over(everything) * F.lit(float(total_ratio))))
    # Fill up by rising ratio of limit to weight: a source is full if all sources
    # from it on could take as much per weight as it can.
    rising = Window.orderBy(F.col("most") / F.col("weight"), F.col("origin").asc_nulls_last())
    before = F.coalesce(F.sum("most").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    sources = sources.withColumn(
        "full", before + F.col("most") / F.col("weight") * open_weight <= F.col("wanted"))
    taken = F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).over(everything)
    left = F.sum(F.when(~F.col("full"), F.col("weight")).otherwise(0.0)).over(everything)
    share = (F.col("wanted") - taken) / left * F.col("weight")
    sources = sources.withColumn(
        "target", F.when(F.col("full"), F.col("most")).otherwise(F.least(share, "most")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = (sources.withColumn("copies", F.floor(rate))
               .withColumn("missing", F.col("target") - F.col("copies") * F.col("source_size")))

    up_to = Window.partitionBy("origin").orderBy("slice")
    reached = F.sum("words").over(up_to)
    cut = (F.col("slice") + (F.col("missing") - F.col("reached") + F.col("words")) / F.col("words")) / SLICES
    cuts = (slices.withColumn("reached", reached)
            .join(sources.select(F.col("origin").alias("of"), "missing"),
                  F.col("origin").eqNullSafe(F.col("of")))
            .where((F.col("words") > 0) & (F.col("reached") - F.col("words") < F.col("missing"))
                   & (F.col("missing") <= F.col("reached")))
            .groupBy("of").agg(F.min(cut).alias("cut")))
    return (sources.join(cuts, F.col("origin").eqNullSafe(F.col("of")), "left")
            .select(F.col("origin").alias("of"), "source_size", "target", "copies",
                    F.coalesce("cut", F.lit(0.0)).alias("cut")))


def plan_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), total_ratio: float = 1.5,
             max_repeats: float = 2.0, seed: int = 17) -> DataFrame:
    """Each document as struct ``doc`` with ``size``, ``source_size``, ``target`` and ``times``.

    ``weights`` go to the sources in code-point order, null last, and repeat.
    The mix holds ``total_ratio`` times all words, no source more than
    ``max_repeats`` times its own; what a full source can't take is shared
    among the others by weight.  ``times`` is how often the mix holds the document.
    """
    shared_dir(docs.sparkSession)
    sized = _sized(docs, seed)
    rates = source_rates(sized, weights, total_ratio, max_repeats).checkpoint()
    times: Column = F.col("copies") + F.when(F.col("coin") < F.col("cut"), 1).otherwise(0)
    return (sized.join(broadcast_if_small(rates), F.col("origin").eqNullSafe(F.col("of")))
            .select("doc", "size", "source_size", "target", times.cast("int").alias("times")))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, each document as often as the mix holds it."""
    planned = plan_mix(docs, **options).where(F.col("times") > 0)
    return (planned.select("doc", F.explode(F.sequence(F.lit(1), "times")).alias("copy"))
            .select("doc.*"))
