"""How many cars are on offer each day.

A listing is on offer from its first day to its last.  Only the days on which cars come and go
are counted and summed up; a car's days are never listed one by one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carlake.functions import normalize_name, parse_date, utc_date


def merge_spans(spans: DataFrame, keys: Sequence[str], gap: str) -> DataFrame:
    """Join the spans from ``first`` to ``last`` of a key that overlap or lie at most ``gap`` apart.

    ``gap`` is an interval in SQL, such as ``INTERVAL '1' DAY``.  Null keys are equal.
    """
    order = Window.partitionBy(*keys).orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = before.isNull() | (F.col("first") > before + F.expr(gap))
    return (spans.select(*keys, "first", "last", starts.cast("int").alias("starts"))
            .withColumn("span", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, "span").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("span"))


def offer_spans(raw: DataFrame) -> DataFrame:
    """Per listing: cleaned make and car of its latest landing, and its ``first`` and ``last`` day on offer.

    Listings with the same VIN are one car; one without a VIN is a car of its own.
    """
    landed = utc_date(raw, "ingested_at")
    latest = F.max_by(F.struct("vin", "make_name"), "ingested_at")
    listings = raw.groupBy("listing_id").agg(
        latest.alias("latest"), F.min(F.least(landed, parse_date("listed_date"))).alias("first"), F.max(landed).alias("last"))
    car = F.coalesce(F.concat(F.lit("vin "), "latest.vin"), F.concat(F.lit("listing "), "listing_id"))
    return listings.select(normalize_name("latest.make_name").alias("make_name"), car.alias("car"), "first", "last").where(
        "make_name IS NOT NULL")


def daily_market_supply(raw: DataFrame) -> DataFrame:
    """Per day and make with cars on offer: ``cars``, those that ``arrived`` on it, and those ``departing`` after it."""
    # A VIN may stand in very many listings, but it has no more spans than there are first days.
    spans = offer_spans(raw).groupBy("make_name", "car", "first").agg(F.max("last").alias("last"))
    spans = merge_spans(spans, ["make_name", "car"], "INTERVAL '1' DAY")
    comings = spans.groupBy("make_name", F.col("first").alias("day")).agg(F.count(F.lit(1)).alias("arrived"))
    goings = spans.groupBy("make_name", F.col("last").alias("day")).agg(F.count(F.lit(1)).alias("departing"))
    # The day after a departure is a day of change as well.
    none = F.lit(0).cast("long")
    changes = (comings.select("make_name", "day", "arrived", none.alias("departing"), F.col("arrived").alias("change"))
               .unionByName(goings.select("make_name", "day", none.alias("arrived"), "departing", none.alias("change")))
               .unionByName(goings.select("make_name", F.date_add("day", 1).alias("day"), none.alias("arrived"),
                                          none.alias("departing"), (-F.col("departing")).alias("change"))))
    days = changes.groupBy("make_name", "day").agg(*[F.sum(c).alias(c) for c in ("arrived", "departing", "change")])
    order = Window.partitionBy("make_name").orderBy("day")
    cars = F.sum("change").over(order.rowsBetween(Window.unboundedPreceding, 0))
    until = F.coalesce(F.date_sub(F.lead("day").over(order), 1), "day")
    steps = days.withColumns({"cars": cars, "until": until}).where("cars > 0")
    # Until the next change the number of cars stays as it is.
    every = steps.withColumn("date", F.explode(F.sequence("day", "until")))
    changed = F.col("date") == F.col("day")
    return every.select(F.col("date").alias("day"), "make_name", "cars", *[
        F.when(changed, F.col(c)).otherwise(0).alias(c) for c in ("arrived", "departing")])
