"""Data-quality reports over raw listings and the cleaned store.

These reports show what the cleaning drops or merges and why, so that a
load can be checked before the reports use its output:

* year discovery and per-year load counts;
* rows set aside with each failed rule (quarantine);
* missing and unparsable values per column;
* repeated ``(year, vin)`` keys, VINs under several years, make spellings
  that merge into one name;
* a validation summary of a stored cleaned table.

All are grouped aggregations with map-side partial aggregation; none
collects rows of a group into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlake.functions import (
    extract_cylinders,
    extract_displacement,
    extract_power,
    extract_torque,
    is_decimal_text,
    is_integer_text,
    is_positive,
    normalize_name,
    parse_int,
    row_digest,
)
from carlake.operators.models import JUNK_MODELS
from carlake.schema import CLEANING_INPUT_COLUMNS


def available_years(raw: DataFrame) -> DataFrame:
    """Distinct integer model years of the raw rows."""
    return (raw.select(parse_int("year").alias("year"))
               .where(F.col("year").isNotNull()).distinct())


def load_counts_by_year(raw: DataFrame) -> DataFrame:
    """Per integer year: raw rows, distinct VINs written (nulls one) and duplicates dropped."""
    per_key = (raw.select(parse_int("year").alias("year"), "vin")
                  .where(F.col("year").isNotNull())
                  .groupBy("year", "vin").agg(F.count(F.lit(1)).alias("n")))
    return (per_key.groupBy("year")
            .agg(F.sum("n").alias("raw_rows"), F.count(F.lit(1)).alias("rows_written"))
            .withColumn("duplicates_dropped", F.col("raw_rows") - F.col("rows_written")))


def ingest_summary(raw: DataFrame) -> DataFrame:
    """Years found, years loaded and rows written by a full cleaning run."""
    per_year = load_counts_by_year(raw)
    return per_year.agg(
        F.count(F.lit(1)).alias("years_found"),
        F.count(F.when(F.col("rows_written") > 0, 1)).alias("years_loaded"),
        F.coalesce(F.sum("rows_written"), F.lit(0)).cast("long").alias("rows_written"))


# Rules a raw row can fail, in report order.
QUARANTINE_RULES = ("year", "price", "make", "model", "engine")


def quarantine_reasons(raw: DataFrame) -> DataFrame:
    """One row per raw row and failed rule: ``listing_id, ingested_at, vin, reason``.

    Rules: ``year`` not integer text; ``price`` missing or not a decimal
    number; ``make`` missing; ``model`` missing or, in name form, a junk
    model; ``engine`` power or displacement, as cleaning parses them,
    missing or not above zero.
    """
    model_form = normalize_name("model_name")
    failed = {
        "year": ~F.coalesce(is_integer_text("year"), F.lit(False)),
        "price": ~F.coalesce(is_decimal_text("price"), F.lit(False)),
        "make": F.col("make_name").isNull(),
        "model": F.col("model_name").isNull() | model_form.isin(*JUNK_MODELS),
        "engine": ~(is_positive(extract_power("power"))
                    & is_positive(extract_displacement("engine_displacement"))),
    }
    reasons = F.filter(F.array(*[F.when(failed[r], F.lit(r)) for r in QUARANTINE_RULES]),
                       lambda r: r.isNotNull())
    return (raw.select("listing_id", "ingested_at", "vin", reasons.alias("reasons"))
               .select("listing_id", "ingested_at", "vin", F.explode("reasons").alias("reason")))


def listing_quality_report(raw: DataFrame) -> DataFrame:
    """Per cleaning input column: rows, missing values and unparsable values.

    One pass: a single global aggregation of per-column flags, then unpivoted
    to one row per column.
    """
    parses = {
        "year": lambda c: parse_int(c),
        "daysonmarket": lambda c: parse_int(c),
        "price": lambda c: F.when(is_decimal_text(c), F.lit(1)),
        "engine_cylinders": extract_cylinders,
        "engine_displacement": extract_displacement,
        "power": extract_power,
        "torque": extract_torque,
    }
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in CLEANING_INPUT_COLUMNS:
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"null__{c}"))
        if c in parses:
            bad = F.col(c).isNotNull() & parses[c](F.col(c)).isNull()
            aggs.append(F.count(F.when(bad, 1)).alias(f"bad__{c}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"bad__{c}"))
    totals = raw.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                 F.col(f"null__{c}").alias("null_count"),
                                 F.col(f"bad__{c}").alias("unparsable_count"))
                        for c in CLEANING_INPUT_COLUMNS])
    return (totals.select("rows", F.inline(entries))
                  .select("column_name", "rows", "null_count", "unparsable_count"))


def duplicate_vin_report(raw: DataFrame) -> DataFrame:
    """``(year, vin)`` pairs with two or more raw rows: rows, listing ids, exact repeats.

    One pass; whole rows are compared by a digest, so texts aren't shuffled.
    """
    rows = raw.where(F.col("vin").isNotNull()).select(
        parse_int("year").alias("year"), "vin", "listing_id", row_digest(raw).alias("_row"))
    whole_rows = (rows.where(F.col("year").isNotNull())
                  .groupBy("year", "vin", "listing_id", "_row").agg(F.count(F.lit(1)).alias("_n")))
    per_listing = (whole_rows.groupBy("year", "vin", "listing_id")
                   .agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_distinct")))
    return (per_listing.groupBy("year", "vin")
            .agg(F.sum("_n").alias("rows"),
                 F.count(F.lit(1)).alias("listing_ids"),
                 F.sum("_distinct").alias("_distinct"))
            .where(F.col("rows") >= 2)
            .select("year", "vin", "rows", "listing_ids",
                    (F.col("rows") - F.col("_distinct")).alias("exact_repeats")))


def cross_year_vins(raw: DataFrame) -> DataFrame:
    """VINs carried under two or more integer years: the years and all their rows."""
    per_year = (raw.where(F.col("vin").isNotNull())
                   .select("vin", parse_int("year").alias("year"))
                   .where(F.col("year").isNotNull())
                   .groupBy("vin", "year").agg(F.count(F.lit(1)).alias("n")))
    return (per_year.groupBy("vin")
            .agg(F.sort_array(F.collect_list("year")).alias("years"),
                 F.sum("n").alias("rows"))
            .where(F.size("years") >= 2))


def make_name_variants(raw: DataFrame) -> DataFrame:
    """Name forms reached by two or more raw make spellings, with the spellings."""
    spellings = (raw.where(F.col("make_name").isNotNull())
                    .groupBy(F.col("make_name").alias("spelling"))
                    .agg(F.count(F.lit(1)).alias("n")))
    return (spellings.groupBy(normalize_name("spelling").alias("make_name"))
            .agg(F.sort_array(F.collect_list("spelling")).alias("spellings"),
                 F.sum("n").alias("rows"))
            .where(F.size("spellings") >= 2))


def _total(c: str):
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def cleaned_table_check(store: DataFrame) -> DataFrame:
    """One-row validation of a stored cleaned table.

    ``duplicate_keys`` counts ``(year, vin)`` pairs (year as stored, null VINs
    one key) on more than one row; ``exact_repeats`` is rows minus distinct
    whole rows.  All of it comes from one pass; whole rows are compared by a
    digest, which also spreads the rows without a VIN.
    """
    year = F.col("year").cast("string")
    flags = {
        "bad_years": ~F.coalesce(is_integer_text(year), F.lit(False)),
        "bad_prices": ~F.coalesce(is_decimal_text("price"), F.lit(False)),
        "junk_models": F.coalesce(F.col("model_name").isin(*JUNK_MODELS), F.lit(False)),
    }
    rows = store.select(year.alias("_year"), "vin", row_digest(store).alias("_row"),
                        *[f.cast("long").alias(n) for n, f in flags.items()])
    whole_rows = rows.groupBy("_year", "vin", "_row").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(n).alias(n) for n in flags])
    per_key = whole_rows.groupBy("_year", "vin").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("distinct_rows"), *[F.sum(n).alias(n) for n in flags])
    return per_key.agg(
        _total("n").alias("rows"),
        F.count(F.when(F.col("n") > 1, 1)).alias("duplicate_keys"),
        (_total("n") - _total("distinct_rows")).alias("exact_repeats"),
        *[_total(n).alias(n) for n in flags])
