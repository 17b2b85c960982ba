"""Structured Streaming jobs over landing folders of listings.

Sources are file streams: new Parquet files of raw listings (or of cleaned
rows) landing in a folder.  Every job keeps its progress in a checkpoint
folder, so a stopped job restarts from its last committed batch: nothing is
lost and nothing is counted twice.

* :func:`start_clean_listings` - clean rows as they land and write each
  ``(year, vin)`` key once to a year-partitioned table.  Keys already
  written are remembered in the query's state (streaming de-duplication),
  and the file sink commits each batch exactly once.
* :func:`start_load_counts` - running per-year load counts.
* :func:`start_model_stats`, :func:`start_engine_groups` - the make and
  model report and the grid engine report kept current.
* :func:`start_merge_listings` - upsert each batch into a cleaned table.

Reports run in complete output mode: the state holds one row per group (a
model, a year, an engine cell), and each batch rewrites the small result
table whole, which is idempotent when a batch is replayed.

For keyed state that grows with the number of listings (the de-duplication
keys), configure the RocksDB state store provider on the session
(``spark.sql.streaming.stateStore.providerClass``), which keeps state on
local disk and in checkpoints instead of executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carlake.functions import parse_decimal
from carlake.operators.cleaning import cleaned_columns, clean_listings, with_int_year
from carlake.operators.engines import CELL, accepted_for_grid, with_cells
from carlake.operators.models import REPORT_KEYS, kept_group, parsed_report_rows
from carlake.plans.loads import merge_listings
from carlake.schema import CLEANED_COLUMNS
from carlake.streaming.csv_landing import ANY_AGE


def file_stream(spark: SparkSession, folder: str, schema=None, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of Parquet files landing in ``folder`` (optionally matching ``glob``).

    Without ``schema`` the schema is taken from the files already present
    (footers only).
    """
    if schema is None:
        batch = spark.read
        if glob:
            batch = batch.option("pathGlobFilter", glob)
        schema = batch.parquet(folder).schema
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def start_clean_listings(raw: DataFrame, table: str, checkpoint: str,
                         available_now: bool = True,
                         interval: str | None = None) -> StreamingQuery:
    """Clean landing raw rows and append each new ``(year, vin)`` key once.

    The first row of a key to arrive is the one written; later rows of the
    key are dropped by the query's de-duplication state.
    """
    cleaned = (with_int_year(raw.select(*CLEANED_COLUMNS))
               .dropDuplicates(["year", "vin"])
               .select(cleaned_columns()))
    writer = (cleaned.writeStream.format("parquet").outputMode("append")
              .partitionBy("year").option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start(table)


def _start_complete(report: DataFrame, finish, path: str, checkpoint: str,
                    available_now: bool, interval: str | None) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        # The whole current result is rewritten: replaying a batch is harmless.
        finish(batch).write.mode("overwrite").parquet(path)
    writer = (report.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def start_load_counts(raw: DataFrame, rows_path: str, keys_path: str, checkpoint: str,
                      available_now: bool = True,
                      interval: str | None = None) -> list[StreamingQuery]:
    """Running per-year counts: raw rows read, and distinct keys written.

    Two queries over the same landing stream: one counts rows per year, the
    other counts distinct ``(year, vin)`` keys per year after streaming
    de-duplication, so a duplicate arriving batches after its first copy is
    still recognised.  Read the result with :func:`read_load_counts`.
    """
    years = raw.select(F.col("vin"), F.col("year")).transform(with_int_year)
    rows = years.groupBy("year").agg(F.count(F.lit(1)).alias("raw_rows"))
    keys = (years.dropDuplicates(["year", "vin"])
            .groupBy("year").agg(F.count(F.lit(1)).alias("rows_written")))
    return [
        _start_complete(rows, lambda b: b, rows_path, f"{checkpoint}/rows",
                        available_now, interval),
        _start_complete(keys, lambda b: b, keys_path, f"{checkpoint}/keys",
                        available_now, interval),
    ]


def read_load_counts(spark: SparkSession, rows_path: str, keys_path: str) -> DataFrame:
    """Per-year load counts from the two result tables of :func:`start_load_counts`."""
    rows = spark.read.parquet(rows_path)
    keys = spark.read.parquet(keys_path)
    return (rows.join(keys, "year", "left")
            .select("year", "raw_rows",
                    F.coalesce("rows_written", F.lit(0)).alias("rows_written"))
            .withColumn("duplicates_dropped", F.col("raw_rows") - F.col("rows_written")))


def start_model_stats(listings: DataFrame, path: str, checkpoint: str,
                      available_now: bool = True,
                      interval: str | None = None) -> StreamingQuery:
    """Keep the make and model report current at ``path``."""
    report = (parsed_report_rows(listings).groupBy(*REPORT_KEYS)
              .agg(F.count(F.lit(1)).alias("count"),
                   F.min("price_f").alias("min_price"),
                   F.max("price_f").alias("max_price"),
                   F.avg("price_f").alias("avg_price"),
                   F.collect_set("year_i").alias("years")))

    def finish(batch: DataFrame) -> DataFrame:
        years = F.sort_array("years")
        return batch.where(kept_group()).select(
            *REPORT_KEYS, "count", "min_price", "max_price", "avg_price",
            F.size(years).cast("long").alias("total_years"), years.alias("years_available"))
    return _start_complete(report, finish, path, checkpoint, available_now, interval)


def start_engine_groups(listings: DataFrame, path: str, checkpoint: str,
                        available_now: bool = True,
                        interval: str | None = None) -> StreamingQuery:
    """Keep the grid engine report current at ``path``."""
    rows = with_cells(accepted_for_grid(listings)).select(
        *CELL, F.col("power").cast("double").alias("horsepower"), "model_name",
        parse_decimal("price", "double").alias("price"))
    report = (rows.groupBy(*CELL)
              .agg(F.sum("price").alias("price_sum"), F.count("price").alias("priced"),
                   F.max("horsepower").alias("max_horsepower"),
                   F.min(F.struct((-F.col("horsepower")).alias("neg_power"),
                                  F.col("model_name").alias("model_name"))).alias("top")))

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select(*CELL,
                            F.try_divide(F.col("price_sum"), F.col("priced")).alias("avg_price"),
                            "max_horsepower", F.col("top.model_name").alias("top_model"))
    return _start_complete(report, finish, path, checkpoint, available_now, interval)


def start_merge_listings(raw: DataFrame, table: str, checkpoint: str,
                         available_now: bool = True,
                         interval: str | None = None) -> StreamingQuery:
    """Upsert each landing batch, cleaned, into the cleaned table by ``(year, vin)``.

    The survivor of a key within a batch is chosen deterministically, so a
    batch replayed after a restart merges to the same table.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_listings(clean_listings(batch), table)
    writer = (raw.writeStream.foreachBatch(merge)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()
