"""Jobs over dealers' CSV export files.

The ``csv_exports`` table holds whole files as rows (``path``, ``modified_at``,
``content``), as the delivery archive keeps them.  Each job first writes every
content as one file of exactly its UTF-8 bytes, under its own relative path, into a
fresh folder in the session's shared checkpoint folder, and then works on the files.
The writing runs on the executors through pyarrow's filesystem layer, which reaches
local, HDFS and object-store paths alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlake.operators import profiling
from carlake.operators.cleaning import conform_store
from carlake.plans import loads
from carlake.plans.workspace import new_run_dir
from carlake.sources import csv
from carlake.sources.tables import read_cleaned, read_table, write_by_year
from carlake.streaming import csv_landing


def write_export_files(exports: DataFrame, root: str) -> int:
    """Write every (path, content) row as a file under ``root``; return total bytes."""
    fs, base = pafs.FileSystem.from_uri(root)
    fs.create_dir(base, recursive=True)

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, base = pafs.FileSystem.from_uri(root)
        for frame in frames:
            sizes = []
            for path, content in zip(frame["path"], frame["content"]):
                target = f"{base}/{path.lstrip('/')}"
                fs.create_dir(target.rsplit("/", 1)[0], recursive=True)
                with fs.open_output_stream(target) as out:
                    out.write(content.encode())
                sizes.append(len(content.encode()))
            yield pd.DataFrame({"bytes": sizes})

    written = exports.select("path", "content").mapInPandas(write, "bytes long")
    return int(written.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0])


def export_folder(spark: SparkSession, data_dir: str) -> str:
    root = new_run_dir(spark, "csv-exports")
    write_export_files(read_table(spark, data_dir, "csv_exports"), root)
    return root


def read_csv_quoted(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv.read_csv_quoted(spark, export_folder(spark, data_dir))


def read_csv_backslash(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv.read_csv_backslash(spark, export_folder(spark, data_dir))


def read_csv_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv.read_csv_plain(spark, export_folder(spark, data_dir))


def land_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "csv-landing")
    csv.land_csv_files(spark, export_folder(spark, data_dir), f"{run}/landed", f"{run}/quarantine")
    return spark.read.parquet(f"{run}/landed")


def clean_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    path = new_run_dir(spark, "csv-cleaned")
    loads.load_csv_files(spark, export_folder(spark, data_dir), path)
    return read_cleaned(spark, path)


def storage_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = export_folder(spark, data_dir)
    cleaned = new_run_dir(spark, "csv-cleaned")
    loads.load_csv_files(spark, raw, cleaned)
    return profiling.storage_footprint(spark, raw, cleaned)


def stream_land_csv_exports(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Drop the files into a folder in modified_at order, in several rounds.

    After each round the landing stream runs until it has caught up and
    stops, so every later round is a restart from the stream's checkpoint.
    """
    exports = read_table(spark, data_dir, "csv_exports")
    lo, hi = exports.agg(F.min("modified_at"), F.max("modified_at")).first()
    run = new_run_dir(spark, "csv-stream")
    drop = f"{run}/drop"
    span = (hi - lo) / batches if lo is not None else None
    for i in range(batches):
        if span is None:
            break
        start = lo + span * i
        part = exports.where(F.col("modified_at") >= F.lit(start))
        if i < batches - 1:
            part = part.where(F.col("modified_at") < F.lit(start + span))
        write_export_files(part, drop)
        csv_landing.start_csv_landing(spark, drop, f"{run}/landed", f"{run}/quarantine",
                                      f"{run}/checkpoint").awaitTermination()
    return csv_landing.read_landed(spark, f"{run}/landed")


def refresh_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the export files into the stored table and bring the model report up to date."""
    run = new_run_dir(spark, "refresh")
    write_by_year(conform_store(read_table(spark, data_dir, "listing_store")), f"{run}/table")
    loads.refresh_model_report(spark, export_folder(spark, data_dir), f"{run}/table", f"{run}/report")
    return spark.read.parquet(f"{run}/report")
