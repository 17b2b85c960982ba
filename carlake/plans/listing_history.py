"""A stored history of every listing, extended delivery by delivery.

The history has one row per version of a listing: a period with unchanged price, mileage and
dealer.  Two tables lie in its folder:

* ``sightings`` - every landing once, with the values that make a version;
* ``versions`` - the versions, below a folder per extension.

An extension writes the versions of the listings it touches anew, from all of their sightings,
and leaves the others alone.  The latest extension of a listing counts.  So deliveries may come
in any order and more than once, and one that broke off is simply added again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

VALUES = ("price", "mileage", "sp_id")
_LANDING = ("listing_id", "ingested_at")


def listing_versions(sightings: DataFrame) -> DataFrame:
    """The versions of each listing from all of its sightings, each given once."""
    order = Window.partitionBy("listing_id").orderBy("ingested_at")
    values = F.struct(*VALUES)
    changed = ~F.lag(values).over(order).eqNullSafe(values)
    versions = (sightings.withColumn("changed", changed.cast("long"))
                .withColumn("version", F.sum("changed").over(order.rowsBetween(Window.unboundedPreceding, 0)))
                .groupBy("listing_id", "version", *VALUES)
                .agg(F.min("ingested_at").alias("valid_from"), F.count(F.lit(1)).alias("sightings")))
    following = F.lead("valid_from").over(Window.partitionBy("listing_id").orderBy("version"))
    return versions.select("listing_id", "version", *VALUES, "valid_from", following.alias("valid_to"), "sightings")


def _sightings(raw: DataFrame) -> DataFrame:
    return raw.select(*_LANDING, *VALUES).dropDuplicates(list(_LANDING))


def start_listing_history(raw: DataFrame, path: str) -> None:
    """Store the history of a first delivery in the new folder ``path``."""
    _sightings(raw).write.parquet(f"{path}/sightings")
    listing_versions(raw.sparkSession.read.parquet(f"{path}/sightings")).write.parquet(f"{path}/versions/extension=0")


def extend_listing_history(raw: DataFrame, path: str) -> None:
    """Add a delivery to the stored history; its sightings may be older than those known, or known already."""
    spark = raw.sparkSession
    known = spark.read.parquet(f"{path}/sightings")
    _sightings(raw).join(known, list(_LANDING), "left_anti").write.mode("append").parquet(f"{path}/sightings")
    last = spark.read.parquet(f"{path}/versions").agg(F.max("extension")).first()[0]
    touched = spark.read.parquet(f"{path}/sightings").join(raw.select("listing_id").distinct(), "listing_id", "left_semi")
    # An extension without rows leaves its number free, so the next one may take its folder.
    listing_versions(touched).write.mode("overwrite").parquet(f"{path}/versions/extension={0 if last is None else last + 1}")


def read_listing_history(spark: SparkSession, path: str) -> DataFrame:
    """All versions that hold after the deliveries so far."""
    latest = F.max("extension").over(Window.partitionBy("listing_id"))
    versions = spark.read.parquet(f"{path}/versions").withColumn("latest", latest)
    return versions.where("extension = latest").drop("extension", "latest")
