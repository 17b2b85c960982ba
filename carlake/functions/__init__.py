"""Column expressions used by the cleaning and the reports."""

from carlake.functions.numbers import (
    ENGINE_RATIO,
    extract_cylinders,
    extract_displacement,
    extract_power,
    extract_torque,
    is_decimal_text,
    is_integer_text,
    is_positive,
    log_bin,
    parse_decimal,
    parse_int,
    parse_whole_dollars,
    within_ratio,
)
from carlake.functions.sampling import keep_in_sample, keyed_draw
from carlake.functions.text import normalize_name, normalize_text, row_digest, truncate_text
from carlake.functions.times import parse_date, utc_date

__all__ = [
    "ENGINE_RATIO", "extract_cylinders", "extract_displacement", "extract_power",
    "extract_torque", "is_decimal_text", "is_integer_text", "is_positive", "log_bin",
    "parse_decimal", "parse_int", "parse_whole_dollars", "within_ratio",
    "keep_in_sample", "keyed_draw", "normalize_name", "normalize_text", "row_digest", "truncate_text",
    "parse_date", "utc_date",
]
