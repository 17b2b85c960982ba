"""Profiles and previews of stored tables.

* :func:`table_profile` - rows, top-level columns and data files holding rows;
* :func:`preview` - the first rows in a fixed order with long texts cut;
* :func:`storage_footprint` - bytes of raw files against a cleaned table.

File sizes come from a file listing (``binaryFile`` with only ``length``
selected), so no file content is read.  Hidden and marker files such as
``_SUCCESS`` are skipped by Spark's listing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carlake.functions import truncate_text


def table_profile(df: DataFrame) -> DataFrame:
    """Rows, top-level columns and distinct data files of a file-based table."""
    return df.select(F.col("_metadata.file_path").alias("_file")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        F.countDistinct("_file").alias("file_count"))


def preview(df: DataFrame, order_by: Sequence[Column], n: int = 10,
            width: int = 50) -> DataFrame:
    """First ``n`` rows in the given order, every string cut to ``width`` characters.

    Planned as a top-k (each task keeps its ``n`` best rows), never a full sort.
    """
    cut = [truncate_text(F.col(f.name), width).alias(f.name)
           if isinstance(f.dataType, T.StringType) else F.col(f.name)
           for f in df.schema.fields]
    return df.orderBy(*order_by).limit(n).select(cut)


def _file_lengths(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .load(path).select("length"))


def file_bytes(spark: SparkSession, path: str) -> DataFrame:
    """One row with the total byte size of the files under ``path`` (recursive)."""
    return _file_lengths(spark, path).agg(
        F.coalesce(F.sum("length"), F.lit(0)).cast("long").alias("bytes"))


def storage_footprint(spark: SparkSession, raw_path: str, cleaned_path: str) -> DataFrame:
    """Bytes of the raw files, of the cleaned table, and the percentage saved."""
    lengths = (_file_lengths(spark, raw_path).withColumn("raw", F.lit(True))
               .unionByName(_file_lengths(spark, cleaned_path).withColumn("raw", F.lit(False))))
    totals = lengths.agg(
        F.coalesce(F.sum(F.when(F.col("raw"), F.col("length"))), F.lit(0)).cast("long")
         .alias("raw_bytes"),
        F.coalesce(F.sum(F.when(~F.col("raw"), F.col("length"))), F.lit(0)).cast("long")
         .alias("cleaned_bytes"))
    return totals.select(
        "raw_bytes", "cleaned_bytes",
        ((F.lit(1.0) - F.try_divide(F.col("cleaned_bytes"), F.col("raw_bytes"))) * 100)
        .alias("reduction_pct"))
