"""Load jobs that write the cleaned listings table.

The cleaned table is Parquet partitioned by ``year``.  Loads are whole-year
operations wherever possible, so that a rerun replaces exactly what it wrote
before instead of appending duplicates:

* :func:`load_listings` - clean raw rows (all years, some years, or one make)
  and write them; whole-year loads overwrite their partitions, a make load
  appends;
* :func:`reload_years` - replace chosen years from raw rows, leaving others;
* :func:`resume_load` - load only the years the table does not hold yet;
* :func:`merge_listings` - upsert cleaned rows by ``(year, vin)``.

Each job reads its inputs once for the data; year discovery, cleaning and
writing are one Spark plan instead of one pass per year.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from carlake.functions import parse_int
from carlake.operators.cleaning import clean_listings
from carlake.operators.joins import broadcast_if_small
from carlake.operators.models import REPORT_KEYS, model_stats, parsed_report_rows
from carlake.operators.quality import available_years
from carlake.plans.workspace import new_run_dir, remove_run_dir
from carlake.schema import CLEANED_COLUMNS
from carlake.sources.csv import read_csv_quoted
from carlake.sources.tables import read_cleaned, read_cleaned_years, write_by_year


#: Folder in a table that keeps the reports of its loads; readers skip names with an underscore in front.
REPORTS = "_load_reports"


@dataclass(frozen=True)
class LoadReport:
    """Outcome of a load: model years found in the input, years loaded, rows written."""

    years_found: int
    years_loaded: int
    rows_written: int


def load_listings(raw: DataFrame, path: str, years: Sequence[int] | None = None,
                  make: str | None = None) -> LoadReport:
    """Clean ``raw`` and write it into the cleaned table at ``path``.

    Without ``make`` the loaded years are overwritten, so a rerun over the
    same input leaves the table unchanged; with ``make`` the rows are
    appended, since overwriting would erase the year's other makes.
    The returned report is also kept beside the data (see :func:`load_reports`).
    """
    written = Observation("written")
    cleaned = clean_listings(raw, years=years, make=make)
    write_by_year(cleaned, path, mode="append" if make is not None else "overwrite",
                  observation=written)
    found, loaded = _year_counts(raw, years, make)
    report = LoadReport(years_found=found, years_loaded=loaded, rows_written=int(written.get["rows"]))
    raw.sparkSession.createDataFrame([report]).coalesce(1).write.mode("append").json(f"{path}/{REPORTS}")
    return report


def load_reports(spark: SparkSession, path: str) -> DataFrame:
    """The reports of all loads into the table at ``path``, one row each."""
    return spark.read.schema("years_found long, years_loaded long, rows_written long").json(f"{path}/{REPORTS}")


def _year_counts(raw: DataFrame, years, make) -> tuple[int, int]:
    """Distinct integer years of ``raw``, and how many of them the load selects."""
    selected = F.lit(True)
    if years is not None:
        selected = selected & F.col("y").isin([int(y) for y in years])
    if make is not None:
        selected = selected & F.coalesce(F.col("make_name").like(f"%{make}%"), F.lit(False))
    per_year = (raw.select(parse_int("year").alias("y"), "make_name")
                   .where(F.col("y").isNotNull())
                   .groupBy("y").agg(F.max(selected.cast("int")).alias("loaded")))
    row = per_year.agg(F.count(F.lit(1)).alias("found"),
                       F.coalesce(F.sum("loaded"), F.lit(0)).alias("loaded")).first()
    return int(row["found"]), int(row["loaded"])


def reload_years(raw: DataFrame, path: str, years: Sequence[int]) -> None:
    """Replace the chosen model years of the cleaned table from raw rows.

    Only those year partitions are rewritten; other years stay as they were.
    A chosen year without raw rows is empty afterwards.  Running the reload
    twice gives the same table as running it once.
    """
    spark = raw.sparkSession
    wanted = {int(y) for y in years}
    found = {r["year"] for r in available_years(raw).collect()}
    held = {int(r["year"]) for r in held_years(spark, path).where(F.col("year").isin(list(wanted))).collect()}
    write_by_year(clean_listings(raw, years=years), path, mode="overwrite")
    # Only years with rows replace their partition; the others get an empty one.
    clear_years(spark, path, (wanted & held) - found)


def clear_years(spark: SparkSession, path: str, years: Iterable[int]) -> None:
    """Leave the partitions of ``years`` without rows."""
    nothing = read_cleaned(spark, path).drop("year").schema
    for year in sorted(years):
        spark.createDataFrame([], nothing).write.mode("overwrite").parquet(f"{path}/year={year}")


def held_years(spark: SparkSession, path: str) -> DataFrame:
    """Distinct model years that the cleaned table at ``path`` holds."""
    return read_cleaned(spark, path).select("year").distinct()


def resume_load(raw: DataFrame, path: str) -> DataFrame:
    """Append the years of ``raw`` that the cleaned table does not hold yet.

    Returns the appended rows (the new year partitions).  Held years are not
    touched; after a completed load nothing is appended.  The missing years
    are found first - a handful of partition values - so that the appended
    partitions can be read back by partition pruning afterwards.
    """
    spark = raw.sparkSession
    missing = sorted(r.year for r in available_years(raw)
                     .join(held_years(spark, path), "year", "left_anti").collect())
    if missing:
        write_by_year(clean_listings(raw, years=missing), path, mode="append")
    return read_cleaned(spark, path).where(F.col("year").isin(missing))


def merge_listings(source: DataFrame, path: str) -> None:
    """Upsert cleaned ``source`` rows into the cleaned table by ``(year, vin)``.

    Every target row whose key occurs in the source is replaced by the one
    source row of that key; new keys are inserted; other rows stay, repeats
    included.  Rows without a VIN form one key per year on both sides.  Only
    the year partitions present in the source are rewritten, and merging the
    same source again changes nothing.

    ``source`` must hold one row per key, such as the output of
    :func:`carlake.operators.cleaning.clean_listings`.
    """
    spark = source.sparkSession
    # The source is read twice below (its keys and its rows); staging it once keeps
    # an expensive source plan, such as a cleaning, from running twice.  Its size and
    # years are noted on the way.
    stage = new_run_dir(spark, "merge-source")
    staging = Observation("staging")
    (source.select(*CLEANED_COLUMNS)
           .observe(staging, F.count(F.lit(1)).alias("rows"), F.collect_set("year").alias("years"))
           .write.mode("overwrite").parquet(stage))
    try:
        staged = spark.read.parquet(stage).select(*CLEANED_COLUMNS)
        # Only the partitions of the touched years are read.  A small batch is
        # broadcast, so that they aren't shuffled to find what it replaces.
        target = read_cleaned_years(spark, path, staging.get["years"])
        keys = broadcast_if_small(staged.select("year", "vin"), rows=staging.get["rows"])
        merged = anti_join_on_listing_key(target, keys).unionByName(staged)
        # Dynamic partition overwrite writes the new files aside and swaps the
        # touched partitions in at commit, after every task has read the old ones.
        write_by_year(merged, path, mode="overwrite")
    finally:
        remove_run_dir(spark, stage)


def anti_join_on_listing_key(target: DataFrame, source: DataFrame) -> DataFrame:
    """Rows of ``target`` whose ``(year, vin)`` is absent from ``source``.

    VINs compare null-safely, so the null VINs of a year form one key.
    Spark plans the null-safe equality as an ordinary equi-join key.
    """
    keys = source.select(F.col("year").alias("_k_year"), F.col("vin").alias("_k_vin"))
    cond = (target["year"] == keys["_k_year"]) & target["vin"].eqNullSafe(keys["_k_vin"])
    return target.join(keys, cond, "left_anti")


def merge_result(target: DataFrame, source: DataFrame) -> DataFrame:
    """The merged table as a DataFrame, without writing (for previews and checks)."""
    source = source.select(*CLEANED_COLUMNS)
    return anti_join_on_listing_key(target.select(*CLEANED_COLUMNS), source).unionByName(source)


def refresh_model_report(spark: SparkSession, csv_path: str, path: str, report_path: str) -> None:
    """The regular update: merge newly delivered CSV files into the table and rewrite the model report.

    The report has the columns of :func:`carlake.operators.models.model_stats` and ``new_listings``: how
    many of a model's listings came from the files.  A second run over the same files changes nothing.
    """
    stage = new_run_dir(spark, "csv-cleaned")
    clean_listings(read_csv_quoted(spark, csv_path)).write.parquet(stage)
    try:
        delivered = spark.read.parquet(stage)
        merge_listings(delivered, path)
        # After the merge all delivered rows are in the table as they are, so they can be counted apart.
        new = parsed_report_rows(delivered).groupBy(*REPORT_KEYS).agg(F.count(F.lit(1)).alias("new_listings"))
        report = model_stats(read_cleaned(spark, path)).join(new, list(REPORT_KEYS), "left")
        report.withColumn("new_listings", F.coalesce("new_listings", F.lit(0))).write.mode("overwrite").parquet(report_path)
    finally:
        remove_run_dir(spark, stage)


def load_csv_files(spark: SparkSession, csv_path: str, path: str) -> LoadReport:
    """Parse the CSV export files under ``csv_path`` and load them cleaned.

    The files are parsed once, with the quoted multi-line dialect and columns
    bound by header name, into a staged Parquet table (a multi-line CSV file
    is one unsplittable task; the stage is splittable and columnar).  The
    cleaning load then reads the stage.
    """
    stage = new_run_dir(spark, "csv-parsed")
    read_csv_quoted(spark, csv_path).write.mode("overwrite").parquet(stage)
    try:
        return load_listings(spark.read.parquet(stage), path)
    finally:
        remove_run_dir(spark, stage)
