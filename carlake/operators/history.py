"""Listing histories, dealers and the make registry.

* :func:`listing_price_changes` - how a re-scraped listing's asking price and
  days on market moved between its first and last landing;
* :func:`dealer_inventory` - listings, vehicles, makes and prices per dealer;
* :func:`make_registry_coverage` - listed makes against the registry of makes;
* :func:`late_listings` - per landing month, rows whose listing date lies
  more than a year before they landed.

Dealers are heavily skewed (a few dealers appear everywhere); every report is
a grouped aggregation with map-side partial aggregation, and distinct counts
are planned by Spark as a two-level aggregation, so no dealer or listing sits
whole on one task before it is reduced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlake.functions import normalize_name, parse_decimal, parse_int


def listing_price_changes(raw: DataFrame) -> DataFrame:
    """Per listing landed at two or more times: first and last price and days on market.

    A listing is a ``(listing_id, vin)`` pair; exact copies of a landing share
    its ``ingested_at`` and count once.  Prices are parsed when decimal text;
    ``price_change`` is last minus first (null when either is not a number).
    """
    landings = (raw.select("listing_id", "vin", "ingested_at", "price", "daysonmarket")
                   .dropDuplicates(["listing_id", "vin", "ingested_at"]))
    state = F.struct("ingested_at", parse_decimal("price", "double").alias("price"),
                     parse_int("daysonmarket").alias("days"))
    per_listing = (landings.groupBy("listing_id", "vin")
                   .agg(F.count(F.lit(1)).alias("landings"),
                        F.min(state).alias("first"), F.max(state).alias("last"))
                   .where(F.col("landings") >= 2))
    return per_listing.select(
        "listing_id", "vin", "landings",
        F.col("first.ingested_at").alias("first_ingested_at"),
        F.col("last.ingested_at").alias("last_ingested_at"),
        F.col("first.price").alias("first_price"), F.col("last.price").alias("last_price"),
        (F.col("last.price") - F.col("first.price")).alias("price_change"),
        F.col("first.days").alias("first_daysonmarket"),
        F.col("last.days").alias("last_daysonmarket"))


def dealer_inventory(raw: DataFrame) -> DataFrame:
    """Per dealer (``sp_id``): rows, listings, vehicles, makes, mean price and days listed."""
    rows = (raw.where(F.col("sp_id").isNotNull())
               .select("sp_id", "sp_name", "listing_id", "vin",
                       normalize_name("make_name").alias("make"),
                       parse_decimal("price", "double").alias("price"),
                       parse_int("daysonmarket").alias("days")))
    return (rows.groupBy("sp_id")
            .agg(F.min("sp_name").alias("sp_name"),
                 F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("listing_id").alias("listings"),
                 F.countDistinct("vin").alias("vehicles"),
                 F.countDistinct("make").alias("makes"),
                 F.avg("price").alias("avg_price"),
                 F.avg("days").alias("avg_daysonmarket")))


def make_registry_coverage(raw: DataFrame, makes: DataFrame) -> DataFrame:
    """Listed makes against registered makes, matched by name form.

    One row per name form found on either side: raw listing rows with it,
    registry entries with it, and ``status`` - ``both``, ``listed_only``
    (a make the registry lacks) or ``registered_only`` (never listed).
    """
    listed = (raw.where(F.col("make_name").isNotNull())
                 .groupBy(normalize_name("make_name").alias("make_name"))
                 .agg(F.count(F.lit(1)).alias("listings")))
    registered = (makes.groupBy(normalize_name("make_name").alias("make_name"))
                       .agg(F.count(F.lit(1)).alias("registry_entries")))
    joined = listed.join(registered, "make_name", "full_outer")
    status = (F.when(F.col("listings").isNull(), F.lit("registered_only"))
               .when(F.col("registry_entries").isNull(), F.lit("listed_only"))
               .otherwise(F.lit("both")))
    return joined.select("make_name",
                         F.coalesce("listings", F.lit(0)).cast("long").alias("listings"),
                         F.coalesce("registry_entries", F.lit(0)).cast("long")
                          .alias("registry_entries"),
                         status.alias("status"))


# A listing is late when it was listed more than this many days before it landed.
LATE_AFTER_DAYS = 365


def late_listings(raw: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per landing month: rows, rows listed more than ``days`` days before landing,
    rows whose ``listed_date`` is not a ``yyyy-MM-dd`` date, and the late share."""
    listed = F.try_to_date(F.col("listed_date"), "yyyy-MM-dd")
    landed = F.to_date("ingested_at")
    rows = raw.select(F.trunc(landed, "month").alias("landing_month"),
                      listed.alias("listed"), landed.alias("landed"))
    late = F.datediff(F.col("landed"), F.col("listed")) > F.lit(days)
    return (rows.groupBy("landing_month")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(late, 1)).alias("late_rows"),
                 F.count(F.when(F.col("listed").isNull(), 1)).alias("undated_rows"))
            .withColumn("late_share", F.col("late_rows") / F.col("rows")))
