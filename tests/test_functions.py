"""Scalar expressions: name forms, integer and decimal text, engine figures, cells."""

from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carlake.functions import (
    extract_cylinders,
    extract_displacement,
    extract_power,
    extract_torque,
    keyed_draw,
    log_bin,
    normalize_name,
    normalize_text,
    parse_decimal,
    parse_int,
    parse_whole_dollars,
    row_digest,
)


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("raw, expected", [
    ("Mercedes-Benz", "mercedesbenz"),
    ("MX-5 Miata", "mx5 miata"),
    ("Town & Country", "town  country"),
    ("Citroën", "citron"),
    ("A_B", "ab"),
    ("---", ""),
    ("Mönch & Pry", "mnch  pry"),
    ("St. Corvin\t", "st corvin\t"),
    (None, None),
])
def test_normalize_name(spark, raw, expected):
    assert one(spark, normalize_name, raw) == expected


def test_normalize_text_keeps_underscores(spark):
    assert one(spark, normalize_text, 'One_owner! 17" rims') == "one_owner 17 rims"


@pytest.mark.parametrize("fn, raw, expected", [
    (extract_cylinders, "V6 Hybrid", 6),
    (extract_cylinders, "W12", 12),
    (extract_cylinders, "W16", 16),
    (extract_cylinders, "Electric", None),
    (extract_displacement, "2000.0", 2000.0),
    (extract_displacement, "2.5L", 2.0),
    (extract_displacement, "-1500", 1500.0),
    (extract_power, "177 hp @ 5,750 RPM", 177.0),
    (extract_power, "300HP", 300.0),
    (extract_power, "250", 250.0),
    (extract_power, "1,001 hp", 1.0),
    (extract_power, "177.5 hp", 5.0),
    (extract_power, "130 kW @ 5,750", 750.0),
    (extract_power, "130 kW", None),
    (extract_power, None, None),
    (extract_torque, "200 lb-ft @ 1,750 RPM", 200.0),
    (extract_torque, "200 LbFt", 200.0),
    (extract_torque, "200 LB-FT", None),
    (extract_torque, "300 Nm", None),
    (extract_torque, "271 Nm @ 4,000 RPM", None),
    (extract_torque, "271 Nm @ 4,000", 0.0),
])
def test_engine_figures(spark, fn, raw, expected):
    assert one(spark, fn, raw) == expected


@pytest.mark.parametrize("raw, expected", [
    ("2018", 2018), (" 2018", 2018), ("2018 ", 2018), ("+2018", 2018), ("-1", -1),
    ("02018", 2018), ("\t2019\n", 2019), ("2019.0", None), ("20l8", None), ("n/a", None),
    ("", None), (None, None), ("99999999999", None),
])
def test_parse_int(spark, raw, expected):
    assert one(spark, parse_int, raw) == expected


@pytest.mark.parametrize("raw, expected", [
    ("18999.0", 18999.0), ("18999.50", 18999.5), ("-3", -3.0), ("+7.25", 7.25),
    ("$18,995", None), ("call", None), ("", None), ("True", None), ("—", None),
    ("1e5", None), ("NaN", None), (" 12", None), ("12.", None), (None, None),
])
def test_parse_decimal(spark, raw, expected):
    assert one(spark, lambda c: parse_decimal(c, "double"), raw) == expected


@pytest.mark.parametrize("raw, expected", [
    ("18999.50", 18999), ("-12.7", -12), ("12.7", 12), ("call", None), ("0.0", 0),
])
def test_whole_dollars_truncate_toward_zero(spark, raw, expected):
    assert one(spark, parse_whole_dollars, raw) == expected


# Power-to-cell pairs published with the engine report.
PUBLISHED_POWER_BINS = [
    (181, 54), (405, 62), (250, 57), (367, 61), (155, 52), (303, 59), (116, 49), (570, 66),
    (171, 53), (444, 63), (55, 42), (63, 43), (65, 43), (70, 44), (69, 44), (72, 44),
    (67, 44), (73, 45), (78, 45), (79, 45),
]


@pytest.mark.parametrize("power, cell", PUBLISHED_POWER_BINS)
def test_published_power_cells(spark, power, cell):
    assert one(spark, log_bin, float(power), "float") == cell


def test_keyed_draw_is_uniform_and_repeatable(spark):
    df = spark.range(20000).select(keyed_draw(42, "id").alias("u"))
    stats = df.agg(F.min("u"), F.max("u"), F.avg("u")).first()
    assert 0.0 <= stats[0] and stats[1] < 1.0
    assert abs(stats[2] - 0.5) < 0.02
    again = spark.range(20000).repartition(7).select(keyed_draw(42, "id").alias("u"))
    assert sorted(r.u for r in df.collect()) == sorted(r.u for r in again.collect())


# Any text, from control characters through accents and symbols to emoji.
TEXTS = st.text(alphabet=st.characters(min_codepoint=0, max_codepoint=0x1FAFF,
                                       blacklist_categories=("Cs",)), max_size=40)


@settings(max_examples=30, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=20))
def test_name_forms_equal_the_plain_regular_expressions(spark, texts):
    from carlake.functions.text import NAME_DELETE_PATTERN, TEXT_DELETE_PATTERN

    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "v string")
    got = df.select(normalize_name("v").alias("n"), normalize_text("v").alias("t"),
                    F.lower(F.regexp_replace("v", NAME_DELETE_PATTERN, "")).alias("rn"),
                    F.lower(F.regexp_replace("v", TEXT_DELETE_PATTERN, "")).alias("rt")).collect()
    for r in got:
        assert (r.n, r.t) == (r.rn, r.rt)


def test_whole_dollars_of_any_size(spark):
    prices = spark.createDataFrame([("99999999999999999999",), ("-12.9",), ("9" * 400,)], "price string")
    assert [r[0] for r in prices.select(parse_whole_dollars("price")).collect()] == [1e20, -12, None]


def test_row_digests_are_equal_where_rows_are(spark):
    base = ("a", "b", 1.5, datetime(2020, 1, 1, 0, 0, 0, 1))
    rows = [base, base, ("ab", "", *base[2:]), ("", "ab", *base[2:]), (None, "ab", *base[2:]), ("ab", None, *base[2:]),
            (*base[:3], datetime(2020, 1, 1, 0, 0, 0, 2)), (*base[:2], 0.0, None), (*base[:2], -0.0, None), (None,) * 4]
    df = spark.createDataFrame(rows, "a string, b string, c double, d timestamp")
    digests = [r[0] for r in df.select(row_digest(df)).collect()]
    assert [digests.index(d) for d in digests] == [0, 0, 2, 3, 4, 5, 6, 7, 7, 9]
    local = df.withColumn("d", F.col("d").cast("timestamp_ntz"))
    assert local.select(row_digest(local)).distinct().count() == 8
