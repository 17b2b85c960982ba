"""Joins against small sides, broadcast only behind a size check.

Adaptive execution can turn a shuffled join into a broadcast join once it
has measured the small side, but by then the large side's shuffle is
usually already running: both sides' stages start together.  When one side
is a derived key set (repeated keys, per-cell maxima, touched years) that is
normally small but has no proven bound, :func:`broadcast_if_small` measures
it first with a cheap narrow job and broadcasts it only when it fits the
session's broadcast threshold; otherwise the ordinary shuffled join runs.

:func:`mark_possible_matches` spares most rows of a wide table the shuffle when
only few of them have one of the keys, however many keys there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bytes assumed per row of a small key side when comparing with the threshold:
# generous for a few numbers and a short string in Spark's row format.
DEFAULT_ROW_BYTES = 64

# Places of a bitmap of keys; it takes 8 MB at most.
BITMAP_PLACES = 1 << 26


def broadcast_threshold(df: DataFrame) -> int:
    """The session's broadcast threshold in bytes (negative: broadcasts are off)."""
    value = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    value = value.strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20,
             "g": 1 << 30, "gb": 1 << 30}
    for suffix in sorted(units, key=len, reverse=True):
        if value.endswith(suffix) and value[: -len(suffix)].strip().lstrip("-").isdigit():
            return int(value[: -len(suffix)]) * units[suffix]
    return int(value)


def broadcast_if_small(df: DataFrame, row_bytes: int = DEFAULT_ROW_BYTES, rows: int | None = None) -> DataFrame:
    """``df`` marked for broadcast when its measured size fits the threshold.

    Its rows are counted, unless their number is known and given as ``rows``.
    """
    limit = broadcast_threshold(df)
    if limit <= 0:
        return df
    if rows is None:
        rows = df.limit(limit // row_bytes + 1).count()
    return F.broadcast(df) if rows * row_bytes <= limit else df


def mark_possible_matches(rows: DataFrame, values: Sequence[Column | str], keys: DataFrame, flag: str = "possible") -> DataFrame:
    """``rows`` with the column ``flag``: false only if ``values`` is surely no row of ``keys``; nulls are equal.

    The hashes of all keys are marked in a bitmap, and only this is broadcast.  Types have to
    be those of the columns of ``keys``, in the same order.
    """
    def place(columns: Sequence[Column | str]) -> Column:
        return F.pmod(F.xxhash64(*columns), F.lit(BITMAP_PLACES))

    bitmap = keys.select(place(keys.columns).alias("place")).groupBy(F.bitmap_bucket_number("place").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("_bits"))
    position = F.bitmap_bit_position("_place").cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, position % 8) == 1, F.lit(False))
    return (rows.withColumn("_place", place(values)).join(F.broadcast(bitmap), F.bitmap_bucket_number("_place") == F.col("_bucket"), "left")
            .withColumn(flag, marked).drop("_place", "_bucket", "_bits"))
