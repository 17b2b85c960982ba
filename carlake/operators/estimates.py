"""Approximate and model-based summaries for very large tables.

* distinct vehicles per make with HyperLogLog++ sketches;
* price quantiles per make and model with Greenwald-Khanna summaries;
* a per-make least-squares line of price against horsepower.

All are mergeable aggregates: each map task builds a partial sketch or
moment set per group and only those are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlake.functions import parse_decimal
from carlake.operators.engines import accepted_for_grid
from carlake.operators.models import REPORT_KEYS, kept_group, parsed_report_rows

# Relative standard deviation of the distinct-count sketches (about 16k registers).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_vins_per_make(listings: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-null VINs per make (0 when all VINs are null)."""
    return (listings.where(F.col("make_name").isNotNull())
            .groupBy("make_name")
            .agg(F.approx_count_distinct("vin", rsd).alias("distinct_vins")))


def approx_model_price_quantiles(listings: DataFrame,
                                 accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th-percentile price per make and model.

    Groups are those the model report keeps; the estimates are actual parsed
    prices of the group.
    """
    q = F.percentile_approx("price_f", [0.5, 0.9], accuracy)
    return (parsed_report_rows(listings)
            .groupBy(*REPORT_KEYS)
            .agg(F.min("price_f").alias("min_price"), q.alias("q"))
            .where(kept_group())
            .select(*REPORT_KEYS,
                    F.col("q")[0].cast("float").alias("p50_price"),
                    F.col("q")[1].cast("float").alias("p90_price")))


def price_power_fit(listings: DataFrame) -> DataFrame:
    """Per make, the least-squares line ``price = intercept + slope * power``.

    Uses the grid report's accepted rows with a make.  Makes need at least two
    distinct power values, tested as ``min(power) < max(power)``, which needs
    no distinct count.  Population covariance and variance are computed with
    Spark's numerically stable streaming moments.
    """
    rows = (accepted_for_grid(listings).where(F.col("make_name").isNotNull())
            .select("make_name", F.col("power").cast("double").alias("x"),
                    parse_decimal("price", "double").alias("y")))
    slope = F.try_divide(F.covar_pop("x", "y"), F.var_pop("x"))
    return (rows.groupBy("make_name")
            .agg(slope.alias("slope"), F.avg("x").alias("mx"), F.avg("y").alias("my"),
                 F.count(F.lit(1)).alias("rows"),
                 F.min("x").alias("lo"), F.max("x").alias("hi"))
            .where(F.col("lo") < F.col("hi"))
            .select("make_name", "slope",
                    (F.col("my") - F.col("slope") * F.col("mx")).alias("intercept"), "rows"))
