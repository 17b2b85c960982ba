"""Take a faulty delivery back out of the cleaned table after it was merged.

A merge replaces stored rows, so :func:`keep_replaced_rows` puts them aside first.  A withdrawal
then gives every key ``(year, vin)`` of the faulty rows what it would have without them: a row
cleaned from the other deliveries, else the stored rows from before the merge, else nothing.

Most rows of the table and of the other deliveries have none of these keys.  They are told
apart where they are read, so that only few rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from carlake.functions import parse_int
from carlake.operators.cleaning import clean_listings, with_int_year
from carlake.operators.joins import mark_possible_matches
from carlake.plans.loads import anti_join_on_listing_key, clear_years
from carlake.plans.workspace import new_run_dir, remove_run_dir
from carlake.schema import CLEANED_COLUMNS
from carlake.sources.tables import read_cleaned, read_cleaned_years, write_by_year


def _having_key(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` whose year, as an integer, and VIN are among ``keys``; missing VINs are equal."""
    rows = mark_possible_matches(rows, [parse_int(F.col("year").cast("string")), "vin"], keys).where("possible").drop("possible")
    keys = keys.select(F.col("year").alias("_k_year"), F.col("vin").alias("_k_vin"))
    return rows.join(keys, (parse_int(rows["year"].cast("string")) == keys["_k_year"]) & rows["vin"].eqNullSafe(keys["_k_vin"]),
                     "left_semi")


def keep_replaced_rows(raw: DataFrame, path: str, kept: str) -> None:
    """Before ``raw`` is merged into the table at ``path``, store the rows it will replace in the new folder ``kept``.

    A merge that broke off is repeated without this step: some of its own rows may be in the table by then.
    """
    keys = with_int_year(raw.select("year", "vin")).distinct()
    _having_key(read_cleaned(raw.sparkSession, path), keys).write.parquet(kept)


def _changes(stored: DataFrame, wanted: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows that ``keys`` shall have, with ``change`` 1, and those that they have in ``stored``, with -1.

    Some stored rows without such a key are among them, with 0.  ``keys`` are distinct.
    """
    rows = mark_possible_matches(stored, ["year", "vin"], keys).where("possible")
    keys = keys.select(F.col("year").alias("_k_year"), F.col("vin").alias("_k_vin"))
    found = rows.join(keys, (rows["year"] == keys["_k_year"]) & rows["vin"].eqNullSafe(keys["_k_vin"]), "left").select(
        *CLEANED_COLUMNS, F.when(F.col("_k_year").isNotNull(), -1).otherwise(0).alias("change"))
    return wanted.withColumn("change", F.lit(1)).unionByName(found)


def _differing_years(changes: DataFrame) -> list[int]:
    """Model years in which the wanted rows differ from the stored ones, repeats counted."""
    differing = changes.groupBy(*CLEANED_COLUMNS).agg(F.sum("change").alias("n")).where("n != 0")
    return [r["year"] for r in differing.select("year").distinct().collect()]


def withdraw_listings(faulty: DataFrame, others: DataFrame, kept: str, path: str) -> None:
    """Undo the merge of the raw rows ``faulty`` into the table at ``path``.

    ``others`` are all other raw rows merged since ``kept`` was stored (see :func:`keep_replaced_rows`).
    Only model years in which something is left to undo are written anew, so a second withdrawal changes nothing.
    """
    spark = faulty.sparkSession
    stage = new_run_dir(spark, "withdrawal")
    with_int_year(faulty.select("year", "vin")).distinct().write.parquet(f"{stage}/keys")
    try:
        keys = spark.read.parquet(f"{stage}/keys")
        clean_listings(_having_key(others, keys)).write.parquet(f"{stage}/cleaned")
        cleaned = spark.read.parquet(f"{stage}/cleaned").select(*CLEANED_COLUMNS)
        before = anti_join_on_listing_key(_having_key(spark.read.parquet(kept), keys), cleaned)
        # Stored once, so that neither the comparison nor the writing computes these few rows again.
        _changes(read_cleaned(spark, path), cleaned.unionByName(before), keys).write.parquet(f"{stage}/changes")
        changes = spark.read.parquet(f"{stage}/changes")
        years = _differing_years(changes)
        if not years:
            return
        stored = mark_possible_matches(read_cleaned_years(spark, path, years), ["year", "vin"], keys)
        untouched = stored.where("NOT possible").drop("possible")
        rows = changes.where((F.col("change") >= 0) & F.col("year").isin(years)).select(*CLEANED_COLUMNS)
        written = Observation("written")
        write_by_year(rows, path, placed=untouched, observation=written)
        # A year that keeps no row has no partition to be replaced.
        clear_years(spark, path, set(years) - set(written.get["years"]))
    finally:
        remove_run_dir(spark, stage)
