"""Cut a corpus into shards that all hold the sources in the same proportion.

The rows of each source are shuffled by a seeded hash and ranked.  Sorted by
fractional rank (rank divided by the source's number of rows), the sources
interleave evenly, so any contiguous cut of that order matches the mixture.
Equal cuts give shards whose row counts differ by one at most.

Both orders are computed without a global sort: hash and fractional rank are
spread evenly, so slices of their range hold about equally many rows, even of
a source with a third of the corpus.  A row's rank is its place in its slice
plus the rows of the earlier slices.

Null sources form a source of their own.  Null texts count as empty.  Rows
equal in id and text may swap places between runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _slices(docs: DataFrame) -> int:
    """Slices of each range: several for every shuffle partition."""
    return 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def interleave(docs: DataFrame, shards: int = 16, seed: int = 29) -> DataFrame:
    """Each row as struct ``doc`` with ``shard`` (from 0) and ``slot``, gapless from 0 in a shard."""
    n = _slices(docs)
    coin = F.xxhash64(F.lit(seed), "doc_id", F.coalesce(F.col("text"), F.lit("")))
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), coin.alias("coin"),
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("stratum"))
    rows = rows.withColumn("slice", F.floor(F.shiftrightunsigned("coin", 11) / F.lit(float(1 << 53)) * n))

    stratum = Window.partitionBy("stratum")
    earlier = stratum.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("stratum", "slice").agg(F.count(F.lit(1)).alias("rows"))
              .select("stratum", "slice",
                      F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"),
                      F.sum("rows").over(stratum).alias("of")))
    place = F.row_number().over(Window.partitionBy("stratum", "slice")
                                .orderBy(F.shiftrightunsigned("coin", 11), "coin"))
    ranked = (rows.withColumn("place", place).join(starts, ["stratum", "slice"])
              .withColumn("odd", 2 * (F.col("start") + F.col("place")) - 1)
              .withColumn("part", F.expr(f"odd * {n} div (2 * of)")))

    past = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (ranked.groupBy("part").agg(F.count(F.lit(1)).alias("rows"))  # no more than n rows
             .select("part", F.coalesce(F.sum("rows").over(past), F.lit(0)).alias("before"),
                     F.sum("rows").over(Window.partitionBy(F.lit(0))).alias("total")))
    within = Window.partitionBy("part").orderBy(F.col("odd") / F.col("of"), "stratum", "coin")
    placed = (ranked.withColumn("next", F.row_number().over(within)).join(parts, "part")
              .withColumn("index", F.col("before") + F.col("next") - 1)
              .withColumn("shard", F.expr(f"int(index * {shards} div total)")))
    slot = F.expr(f"index - (shard * total + {shards - 1}) div {shards}")
    return placed.select("doc", "shard", slot.alias("slot"))


def shard_documents(docs: DataFrame, shards: int = 16, seed: int = 29) -> DataFrame:
    """The columns of ``docs`` with ``shard`` and ``slot``, which replace columns of these names."""
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c.lower() not in ("shard", "slot")]
    return interleave(docs, shards, seed).select(*kept, "shard", "slot")
