"""Repeatable samples and what they keep.

Samples are keyed Bernoulli draws (see :mod:`carlake.functions.sampling`):
each row is kept or not by a hash of a seed and its key columns, so reruns
and repartitioning give the same sample, exact repeats of a key stay
together, and a smaller fraction's sample lies inside a larger one's.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlake.functions import keep_in_sample, keyed_draw, parse_decimal
from carlake.operators.models import REPORT_KEYS, complete_rows, kept_group

DEFAULT_SEED = 42
# The raw listings' landing key: rows equal in it are copies of one landing.
LANDING_KEY = ("listing_id", "ingested_at")


def sample_rows(df: DataFrame, fraction: float, seed: int = DEFAULT_SEED,
                keys: Sequence[str] | None = None) -> DataFrame:
    """Keyed Bernoulli sample of ``df``; ``keys`` defaults to every column."""
    keys = list(keys) if keys is not None else df.columns
    return df.where(keep_in_sample(fraction, seed, *keys))


def sample_coverage(listings: DataFrame, fractions: Sequence[float] = (1.0, 0.5, 0.25),
                    seed: int = DEFAULT_SEED) -> DataFrame:
    """Per fraction: complete rows a sample keeps and model-report groups found in it.

    Every complete row is drawn once, keyed by all its columns, and routed to
    each fraction whose threshold its draw is under; one grouped aggregation
    then serves all fractions.
    """
    draw = keyed_draw(seed, *listings.columns)
    thresholds = F.array(*[F.lit(float(f)) for f in fractions])
    routed = complete_rows(listings).select(
        F.explode(F.filter(thresholds, lambda f: draw < f)).alias("fraction"),
        *REPORT_KEYS, parse_decimal("price", "float").alias("price_f"))
    groups = (routed.groupBy("fraction", *REPORT_KEYS)
              .agg(F.count(F.lit(1)).alias("n"), F.min("price_f").alias("min_price")))
    per_fraction = groups.groupBy("fraction").agg(
        F.sum("n").alias("row_count"),
        F.count(F.when(kept_group(), 1)).alias("valid_groups"))
    every_fraction = listings.sparkSession.createDataFrame(
        [(float(f),) for f in fractions], "fraction double")
    return (every_fraction.join(per_fraction, "fraction", "left")
            .select("fraction",
                    F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
                    F.coalesce("valid_groups", F.lit(0)).cast("long").alias("valid_groups")))


def approx_model_counts(listings: DataFrame, fraction: float = 0.1,
                        seed: int = DEFAULT_SEED) -> DataFrame:
    """Listings per make and model estimated from a keyed sample (count / fraction)."""
    if not 0.0 < fraction <= 1.0:
        raise ValueError(f"fraction must lie in (0, 1], got {fraction}")
    sampled = sample_rows(complete_rows(listings), fraction, seed, keys=listings.columns)
    return (sampled.groupBy(*REPORT_KEYS)
            .agg((F.count(F.lit(1)) / F.lit(float(fraction))).alias("est_count")))
