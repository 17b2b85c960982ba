"""Parsing of numbers held as text, and extraction of engine figures.

Two text rules are used throughout:

* integer text - optional sign and ASCII digits, surrounding white space
  ignored (``' 2018'`` is 2018; ``'2019.0'``, ``'20l8'`` and ``'n/a'`` are not
  integers);
* decimal text - optional sign, ASCII digits and an optional fraction, with
  nothing around them (``'18999.50'`` is a price; ``'$18,995'``, ``'call'``
  and ``''`` are not).

Engine figures come from the first run of digits only, so a sign, a
thousands separator or a fraction is lost: ``'2.5L'`` gives 2 and
``'1,001 hp'`` gives 1.  These are the established cleaning rules and are
kept as they are.

All parsing uses ``try_cast`` so that the result is null, not an error, for
unparsable text whatever the session's ANSI setting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT_PATTERN = r"^\s*([+-]?[0-9]+)\s*\z"
DECIMAL_TEXT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# First maximal digit run.
DIGITS_PATTERN = r"([0-9]+)"
# Digit run followed by optional white space and 'hp' in any case, or by the end.
POWER_PATTERN = r"([0-9]+)(\s*[Hh][Pp]|\z)"
# Digit run followed by optional white space and 'lb-ft' or 'lbft'; only the
# 'l' and the 'f' may be upper-case.  Or by the end of the text.
TORQUE_PATTERN = r"([0-9]+)(\s*[Ll]b-?[Ff]t|\z)"

# Ratio between neighbouring engine cells: ten percent.
ENGINE_RATIO = 1.1


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_integer_text(c) -> Column:
    return _col(c).rlike(INTEGER_TEXT_PATTERN)


def is_decimal_text(c) -> Column:
    return _col(c).rlike(DECIMAL_TEXT_PATTERN)


def parse_int(c) -> Column:
    """Integer of integer text, else null (also on 32-bit overflow)."""
    c = _col(c)
    return F.when(is_integer_text(c),
                  F.regexp_extract(c, INTEGER_TEXT_PATTERN, 1).try_cast("int"))


def parse_decimal(c, to: str = "double") -> Column:
    """Number of decimal text as ``to`` (float, double, ...), else null."""
    c = _col(c)
    return F.when(is_decimal_text(c), c.try_cast(to))


def parse_whole_dollars(c) -> Column:
    """Decimal text truncated toward zero to a whole number, as a double so that it may be of any size, else null."""
    number = parse_decimal(c)
    # Beyond a double's range the remainder is no number.
    return F.nullif(number - number % 1, F.lit(float("nan")))


def _extract(c, pattern: str, to: str) -> Column:
    # regexp_extract yields '' when nothing matches; try_cast turns it into null.
    return F.regexp_extract(_col(c), pattern, 1).try_cast(to)


def extract_cylinders(c) -> Column:
    """Cylinder count: first digit run as int (``'V6 Hybrid'`` -> 6)."""
    return _extract(c, DIGITS_PATTERN, "int")


def extract_displacement(c) -> Column:
    """Displacement in cc: first digit run as float (``'2000.0'`` -> 2000)."""
    return _extract(c, DIGITS_PATTERN, "float")


def extract_power(c) -> Column:
    """Horsepower: digit run before 'hp' or at the end (``'177 hp @ 5,750 RPM'`` -> 177)."""
    return _extract(c, POWER_PATTERN, "float")


def extract_torque(c) -> Column:
    """Torque in lb-ft: digit run before 'lb-ft'/'lbft' or at the end."""
    return _extract(c, TORQUE_PATTERN, "float")


def is_positive(c) -> Column:
    """Above zero; null and NaN fail (Spark orders NaN above every number)."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (c > 0)


def log_bin(c, ratio: float = ENGINE_RATIO) -> Column:
    """Cell number ``floor(ln(x) / ln(ratio))`` in double precision."""
    return F.floor(F.log(_col(c).cast("double")) / F.log(F.lit(ratio)))


def within_ratio(a, b, ratio_num: int = 11, ratio_den: int = 10) -> Column:
    """``den * max(a, b) <= num * min(a, b)``: exact test for 'within ten percent'.

    Float inputs are widened to double, where the products are exact.
    """
    a, b = _col(a).cast("double"), _col(b).cast("double")
    return F.lit(ratio_den) * F.greatest(a, b) <= F.lit(ratio_num) * F.least(a, b)
