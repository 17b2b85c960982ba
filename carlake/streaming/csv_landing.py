"""Landing CSV export files continuously as they appear in a drop folder.

The file stream source records every file it has handed to a batch in the
checkpoint, so each file is landed exactly once, also across restarts.
Each batch is parsed with the quoted multi-line dialect; records with the
header's field count are landed, the others quarantined with their file
path.  Batch outputs go to a folder per batch id, overwritten if the batch
is replayed, so a replay never duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carlake.schema import RAW_COLUMNS
from carlake.sources.csv import bind_batch, record_stream, relative_path, split_landed

# By default Spark skips files a week older than the newest one it has seen;
# late deliveries and copies that keep their time must arrive as well.
ANY_AGE = "36500d"
BATCH_COLUMN = "landing_batch"


def start_csv_landing(spark: SparkSession, drop_dir: str, landed_path: str,
                      quarantine_path: str, checkpoint: str,
                      columns: list[str] | None = None,
                      max_files_per_trigger: int | None = None,
                      available_now: bool = True,
                      interval: str | None = None) -> StreamingQuery:
    """Start landing the CSV files of ``drop_dir`` (searched recursively).

    ``columns`` names the columns to land (the raw export columns by
    default); each file may hold them in an order of its own.
    """
    names = list(columns or RAW_COLUMNS)
    options = {"maxFileAge": ANY_AGE}
    if max_files_per_trigger:
        options["maxFilesPerTrigger"] = str(max_files_per_trigger)
    stream = record_stream(spark, drop_dir, len(names), options)

    def land(batch: DataFrame, batch_id: int) -> None:
        # A file is read by one task from its start, so its header has its smallest number.
        batch = batch.withColumn("at", F.monotonically_increasing_id()).persist()
        try:
            records = bind_batch(batch, names)
            landed, quarantined = split_landed(
                records.withColumn("source_file", relative_path("file", drop_dir)).drop("file"))
            landed.write.mode("overwrite").parquet(f"{landed_path}/{BATCH_COLUMN}={batch_id}")
            quarantined.write.mode("overwrite").parquet(
                f"{quarantine_path}/{BATCH_COLUMN}={batch_id}")
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def read_landed(spark: SparkSession, landed_path: str) -> DataFrame:
    """All rows landed so far, without the batch folder column."""
    return spark.read.parquet(landed_path).drop(BATCH_COLUMN)
