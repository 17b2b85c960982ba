"""Parquet tables: reading a data folder by table name, writing year partitions.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of part files):

* ``car_listings`` - raw export rows, every data column as text, plus
  ``source_file`` and ``ingested_at``;
* ``listing_store`` - cleaned rows that earlier loads wrote (year and days on
  market still text);
* ``csv_exports`` - raw CSV files as rows of ``path``, ``modified_at``, ``content``;
* ``car_makes`` - the registry of makes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from carlake.schema import CLEANED_COLUMNS, CLEANED_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def write_by_year(df: DataFrame, path: str, mode: str = "overwrite",
                  observation: Observation | None = None, placed: DataFrame | None = None) -> None:
    """Write cleaned rows as Parquet partitioned by ``year``.

    ``overwrite`` replaces only the year partitions present in ``df``
    (dynamic partition overwrite), so reloading whole years is idempotent and
    leaves other years as they were.  ``append`` adds files and is what a
    load restricted to part of a year (for example one make) must use.

    The rows are rebalanced on ``year`` first: adaptive execution splits a
    year holding many rows over several tasks and merges small ones, so each
    task writes few, well-sized files.

    ``placed``, if given, are more rows, just read from year partitions.  Their files
    hold one year each, so they are written by the tasks that read them.

    ``observation``, if given, receives ``rows``, the number of rows written, and
    ``years``, their model years.
    It is attached after the rebalance, in the writing stage, whose task
    results Spark applies exactly once even when tasks are retried.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"mode must be 'overwrite' or 'append', got {mode!r}")
    out = df.hint("rebalance", "year")
    if placed is not None:
        out = placed.unionByName(out)
    if observation is not None:
        out = out.observe(observation, F.count(F.lit(1)).alias("rows"), F.collect_set("year").alias("years"))
    (out.write.mode(mode)
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy("year")
       .parquet(path))


def read_cleaned(spark: SparkSession, path: str) -> DataFrame:
    """Read a cleaned table written by :func:`write_by_year`, in written column order."""
    return (spark.read.schema(CLEANED_SCHEMA).parquet(path)
                 .select(*CLEANED_COLUMNS))


def read_cleaned_years(spark: SparkSession, path: str, years) -> DataFrame:
    """Rows of some year partitions only (pruned at listing time)."""
    return read_cleaned(spark, path).where(F.col("year").isin([int(y) for y in years]))
