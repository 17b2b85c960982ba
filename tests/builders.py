"""Small input tables built by the tests (all values made up for the tests)."""

from __future__ import annotations

from datetime import datetime, timedelta

from carlake.schema import CLEANED_COLUMNS, RAW_COLUMNS

_BASE_TIME = datetime(2020, 1, 1)


def raw_listings(spark, rows: list[dict]):
    """Raw listing rows: every data column text; missing columns are null."""
    full = []
    for i, r in enumerate(rows):
        row = {c: None for c in RAW_COLUMNS}
        row["listing_id"] = str(100000 + i)
        row.update({k: v for k, v in r.items() if k in RAW_COLUMNS})
        row["source_file"] = r.get("source_file", "exports/test.csv")
        row["ingested_at"] = r.get("ingested_at", _BASE_TIME + timedelta(hours=i))
        full.append(row)
    cols = RAW_COLUMNS + ["source_file", "ingested_at"]
    schema = ", ".join(f"`{c}` string" for c in RAW_COLUMNS) + \
        ", source_file string, ingested_at timestamp"
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in full], schema)


STORE_SCHEMA = (
    "vin string, daysonmarket string, price string, year string, engine_type string, "
    "city string, make_name string, model_name string, engine_cylinders int, "
    "engine_displacement float, power float, torque float, description string")


def stored_listings(spark, rows: list[dict]):
    """Rows of a stored cleaned table (year and days on market as text)."""
    return spark.createDataFrame(
        [tuple(r.get(c) for c in CLEANED_COLUMNS) for r in rows], STORE_SCHEMA)
