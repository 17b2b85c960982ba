"""Alerts on dealers whose listings stop arriving.

A dealer's rows are reduced to spans: times between which no pause is too long.  Spans of any
batches, in any order, can be joined, and a late row simply joins the spans around it.  Each
batch stores its spans in a folder of its own, which it replaces if it is repeated after a
restart, and then brings the alerts up to date from all spans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.streaming import StreamingQuery

from carlake.operators.supply import merge_spans

SILENT_HOURS = 720


def dealer_spans(raw: DataFrame, hours: int = SILENT_HOURS) -> DataFrame:
    """Spans of each dealer's rows without a pause of more than ``hours``; rows without a dealer have spans as well."""
    # Rows in the same stretch of that length can't be too far apart, so they are reduced before the shuffle.
    stretches = raw.groupBy("sp_id", F.window("ingested_at", f"{hours} hours")).agg(
        F.min("ingested_at").alias("first"), F.max("ingested_at").alias("last"))
    return merge_spans(stretches, ["sp_id"], f"INTERVAL '{hours}' HOUR")


def silent_dealers(spans: DataFrame, hours: int = SILENT_HOURS) -> DataFrame:
    """Per silence: the dealer, its last row before and its first one after it, null while it lasts.

    The latest row of any dealer, or of none, tells how much time has passed.
    """
    merged = merge_spans(spans, ["sp_id"], f"INTERVAL '{hours}' HOUR")
    resumed = F.lead("first").over(Window.partitionBy("sp_id").orderBy("first"))
    now = spans.agg(F.max("last").alias("now"))  # one row
    silent = F.col("resumed_at").isNotNull() | (F.col("now") > F.col("silent_from") + F.expr(f"INTERVAL '{hours}' HOUR"))
    return (merged.where("sp_id IS NOT NULL").select("sp_id", F.col("last").alias("silent_from"), resumed.alias("resumed_at"))
            .join(F.broadcast(now)).where(silent).drop("now"))


def start_silent_dealer_alerts(raw: DataFrame, path: str, checkpoint: str, hours: int = SILENT_HOURS,
                               available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Keep the alerts in the folder ``path`` current; read them with :func:`read_silent_dealer_alerts`."""
    def update(batch: DataFrame, batch_id: int) -> None:
        dealer_spans(batch, hours).write.mode("overwrite").parquet(f"{path}/spans/batch={batch_id}")
        spans = batch.sparkSession.read.parquet(f"{path}/spans")
        silent_dealers(spans, hours).write.mode("overwrite").parquet(f"{path}/alerts")

    writer = raw.select("sp_id", "ingested_at").writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def read_silent_dealer_alerts(spark: SparkSession, path: str) -> DataFrame:
    """All alerts that hold after the batches so far."""
    return spark.read.parquet(f"{path}/alerts")
