"""Check what listings say of a car against its VIN.

The first three characters of a VIN stand for the maker and the tenth for the model year.
What they mean is learned from the listings themselves: the value most of them give.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carlake.functions import normalize_name, parse_int
from carlake.operators.joins import broadcast_if_small

VIN_LENGTH = 17
#: Year codes recur after this many years.
YEAR_CYCLE = 30
_WHITE_SPACE = " \t\n\x0b\f\r"


def _most_frequent(cars: DataFrame, code: str, value: str, name: str) -> DataFrame:
    """Per ``code``, the ``value`` that most rows have, of equally frequent ones the smallest."""
    counts = cars.where(F.col(value).isNotNull()).groupBy(code, value).agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(code).agg(F.min(F.struct(-F.col("n"), F.col(value).alias("value")))["value"].alias(name))


def _finding(value: str, differs: Column) -> Column:
    return F.when(F.col(value).isNull(), "missing").when(differs, "wrong").otherwise("right")


def verify_listings_by_vin(raw: DataFrame) -> DataFrame:
    """Landings whose make or model year is missing or differs from what the VIN says, with both values.

    Only VINs of 17 characters count, and copies of a landing count once.
    """
    make = F.btrim(normalize_name("make_name"), F.lit(_WHITE_SPACE))
    cars = raw.where(F.length("vin") == VIN_LENGTH).select(
        "listing_id", "ingested_at", "vin", make.alias("make_name"), parse_int("year").alias("year"),
        F.substring("vin", 1, 3).alias("maker_code"), F.substring("vin", 10, 1).alias("year_code")).dropDuplicates(
        ["listing_id", "ingested_at"])
    makes = broadcast_if_small(_most_frequent(cars, "maker_code", "make_name", "vin_make"))
    years = broadcast_if_small(_most_frequent(cars, "year_code", "year", "vin_year"))
    apart = (F.col("year").cast("long") - F.col("vin_year")) % YEAR_CYCLE != 0
    return (cars.join(makes, "maker_code", "left").join(years, "year_code", "left")
            .withColumn("make_finding", _finding("make_name", F.col("make_name") != F.col("vin_make")))
            .withColumn("year_finding", _finding("year", apart))
            .where("make_finding != 'right' OR year_finding != 'right'")
            .select("listing_id", "ingested_at", "vin", "make_name", "vin_make", "make_finding", "year", "vin_year", "year_finding"))
