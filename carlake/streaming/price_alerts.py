"""Alerts on price cuts while newly scraped listings keep arriving.

Rows arrive in any order.  The state of a listing holds its sightings, so one that
comes late is put where it belongs, and the alerts around it are worked out anew.  For
every listing that a batch touches, all of its alerts are written again, below a folder
for the batch.  The latest batch of a listing counts.  A batch that is repeated after a
restart replaces its folder, so no alert is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carlake.functions import parse_decimal

BATCH_COLUMN = "alert_batch"


def _steps(sightings: Column) -> Column:
    """Each element but the last of an array that isn't empty, as ``a``, with the next one as ``b``."""
    steps = F.size(sightings) - 1
    return F.zip_with(F.slice(sightings, 1, steps), F.slice(sightings, 2, steps), lambda a, b: F.struct(a.alias("a"), b.alias("b")))


def once_per_time(sightings: Column) -> Column:
    """Structs of ``at`` and ``price`` in order of time, one for each time."""
    ordered = F.sort_array(sightings)
    later = F.filter(_steps(ordered), lambda s: s["a"]["at"] < s["b"]["at"])
    return F.concat(F.slice(ordered, 1, 1), later["b"])


def price_drops(sightings: Column) -> Column:
    """Time, old and new price of each of the ordered ``sightings`` that is cheaper than the one before it."""
    cheaper = F.filter(_steps(sightings), lambda s: s["b"]["price"] < s["a"]["price"])
    return F.transform(cheaper, lambda s: F.struct(
        s["b"]["at"].alias("dropped_at"), s["a"]["price"].alias("old_price"), s["b"]["price"].alias("new_price")))


def start_price_drop_alerts(raw: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                            interval: str | None = None) -> StreamingQuery:
    """Keep the alerts at ``path`` current; read them with :func:`read_price_drop_alerts`.

    Only rows whose price is a decimal number above 0 count, and copies of a landing count once.
    """
    sightings = raw.select("listing_id", F.col("ingested_at").cast("timestamp_ntz").alias("at"),
                           parse_decimal("price").alias("price")).where("price > 0")
    alerts = (sightings.groupBy("listing_id").agg(F.collect_set(F.struct("at", "price")).alias("sightings"))
              .withColumn("sightings", once_per_time(F.col("sightings")))
              .select("listing_id", price_drops(F.col("sightings")).alias("alerts")))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")

    writer = alerts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def read_price_drop_alerts(spark: SparkSession, path: str) -> DataFrame:
    """All alerts that hold after the batches so far."""
    latest = spark.read.parquet(path).groupBy("listing_id").agg(F.max_by("alerts", BATCH_COLUMN).alias("alerts"))
    return latest.select("listing_id", F.inline("alerts"))
