"""Cleaning of raw listings into the 13-column listings table.

A raw listing row holds every value as text.  Cleaning keeps rows whose model
year is integer text, derives the name forms and engine figures, and keeps
one row per ``(year, vin)``.  De-duplication runs per model year: a VIN seen
under two years stays once in each, and rows without a VIN form one key per
year.

De-duplication prefers the most recent landing of a key (latest
``ingested_at``), which holds the latest price and days on market of a
re-scraped listing; the remaining columns break ties so that the survivor
is repeatable.  It is written as ``row_number() ... = 1``, which Spark plans
with a partial group limit before the shuffle: every map task forwards at
most one row per key, so a key holding a large share of the rows does not
land on one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carlake.functions import (
    extract_cylinders,
    extract_displacement,
    extract_power,
    extract_torque,
    normalize_name,
    normalize_text,
    parse_int,
)
from carlake.schema import CLEANED_COLUMNS, CLEANED_SCHEMA


def cleaned_columns() -> list[Column]:
    """The 13 cleaned columns derived from raw text columns, in written order.

    Expects ``year`` to be an int column already (see :func:`with_int_year`).
    """
    return [
        F.col("vin"),
        parse_int("daysonmarket").alias("daysonmarket"),
        F.col("price"),
        F.col("year").cast("int").alias("year"),
        F.col("engine_type"),
        normalize_name("city").alias("city"),
        normalize_name("make_name").alias("make_name"),
        normalize_name("model_name").alias("model_name"),
        extract_cylinders("engine_cylinders").alias("engine_cylinders"),
        extract_displacement("engine_displacement").alias("engine_displacement"),
        extract_power("power").alias("power"),
        extract_torque("torque").alias("torque"),
        normalize_text("description").alias("description"),
    ]


def standardize_listing_fields(raw: DataFrame) -> DataFrame:
    """Derive the eight cleaned name, text and engine columns for every raw row.

    No row is filtered or de-duplicated; ``listing_id``, ``ingested_at``,
    ``vin`` and ``year`` pass through unchanged.
    """
    return raw.select(
        "listing_id", "ingested_at", "vin", "year",
        normalize_name("city").alias("city"),
        normalize_name("make_name").alias("make_name"),
        normalize_name("model_name").alias("model_name"),
        normalize_text("description").alias("description"),
        extract_cylinders("engine_cylinders").alias("engine_cylinders"),
        extract_displacement("engine_displacement").alias("engine_displacement"),
        extract_power("power").alias("power"),
        extract_torque("torque").alias("torque"),
    )


def with_int_year(df: DataFrame, years: Sequence[int] | None = None) -> DataFrame:
    """Replace text ``year`` by its integer and drop rows without one.

    ``years`` optionally keeps only those model years.
    """
    out = df.withColumn("year", parse_int("year")).where(F.col("year").isNotNull())
    if years is not None:
        out = out.where(F.col("year").isin([int(y) for y in years]))
    return out


def filter_make(raw: DataFrame, text: str) -> DataFrame:
    """Raw rows whose make matches SQL ``LIKE '%text%'`` (case-sensitive).

    ``%`` and ``_`` inside ``text`` act as wildcards; null makes never match.
    """
    return raw.where(F.col("make_name").like(f"%{text}%"))


# Long free-text columns break survivor ties by a 64-bit hash of their value
# rather than by the text itself: the choice stays repeatable, and a report
# that does not output the text no longer shuffles it, since the hash is
# computed before the shuffle.
HASHED_TIE_COLUMNS = ("description",)


def dedupe_by_key(df: DataFrame, keys: Sequence[str],
                  prefer: Sequence[Column] = ()) -> DataFrame:
    """One row per distinct ``keys`` (nulls equal), each an unchanged input row.

    ``prefer`` lists sort expressions that pick the survivor; the other
    columns follow in ascending order (long texts by their hash), so the
    choice is repeatable.
    """
    rest = [(F.xxhash64(c) if c in HASHED_TIE_COLUMNS else F.col(c)).asc_nulls_last()
            for c in df.columns if c not in keys]
    w = Window.partitionBy(*keys).orderBy(*prefer, *rest)
    return (df.withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") == 1)
              .drop("_rn"))


def latest_landing() -> tuple[Column, ...]:
    """Survivor preference for raw landings: the most recent landing of a key."""
    return (F.col("ingested_at").desc_nulls_last(),)


def clean_listings(raw: DataFrame, years: Sequence[int] | None = None,
                   make: str | None = None) -> DataFrame:
    """Raw listings to cleaned listings, one row per ``(year, vin)``.

    ``years`` restricts the load to some model years (a year chunk);
    ``make`` keeps raw makes matching ``LIKE '%make%'``.
    """
    cols = list(CLEANED_COLUMNS)
    prefer: tuple[Column, ...] = ()
    if "ingested_at" in raw.columns:
        cols.append("ingested_at")
        prefer = latest_landing()
    df = raw.select(*cols)
    if make is not None:
        df = filter_make(df, make)
    df = with_int_year(df, years)
    df = dedupe_by_key(df, ["year", "vin"], prefer)
    return df.select(cleaned_columns())


def conform_store(store: DataFrame) -> DataFrame:
    """Read a store written by the old cleaning job as cleaned rows.

    The old job kept ``year`` and ``daysonmarket`` as text.  Rows whose year
    is not integer text are dropped; days on market becomes an integer when
    it is integer text, else null.  Other columns are unchanged, repeats kept.
    """
    out = store.select(*CLEANED_COLUMNS)
    if dict(out.dtypes)["year"] == "string":
        out = with_int_year(out)
    if dict(out.dtypes)["daysonmarket"] == "string":
        out = out.withColumn("daysonmarket", parse_int("daysonmarket"))
    return out.select([F.col(f.name).cast(f.dataType) for f in CLEANED_SCHEMA.fields])
