"""Name and text forms.

Names are matched after punctuation is deleted, not replaced, and after
lower-casing; nothing is trimmed.  So ``Mercedes-Benz`` becomes
``mercedesbenz`` and ``Town & Country`` becomes ``town  country`` (two
blanks).  Non-ASCII letters are deleted too.  Deletion happens before
lower-casing, so characters whose lower-case form is ASCII (such as the
Kelvin sign) are still deleted.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters kept in a name: ASCII letters, ASCII digits and white space.
NAME_DELETE_PATTERN = r"[^a-zA-Z0-9\s]"
# Characters kept in free text: as for names, plus the underscore.
TEXT_DELETE_PATTERN = r"[^a-zA-Z0-9_\s]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The white space kept by both forms: the characters of the regular-expression
# class \s (space, tab, line feed, vertical tab, form feed, carriage return).
_WHITE_SPACE = " \t\n\x0b\f\r"
# ASCII characters deleted from names: everything but letters, digits and white space.
_ASCII_DELETED_FROM_NAMES = "".join(
    ch for ch in map(chr, range(128)) if not ch.isalnum() and ch not in _WHITE_SPACE)
# Free text keeps the underscore as well.
_ASCII_DELETED_FROM_TEXT = _ASCII_DELETED_FROM_NAMES.replace("_", "")
_NON_ASCII_PATTERN = r"[^\x00-\x7F]"


def _delete_and_lower(c: Column, ascii_deleted: str) -> Column:
    # Same result as lower(regexp_replace(c, NAME/TEXT_DELETE_PATTERN, '')), and
    # several times faster on long texts.  One translate lower-cases A-Z and
    # drops the deleted ASCII characters (lower-casing after deletion only
    # ever touches ASCII letters, since everything else is gone); a regular
    # expression then removes non-ASCII characters, and only runs on values
    # that hold some (their byte length differs from their character length).
    kept = F.translate(c, string.ascii_uppercase + ascii_deleted, string.ascii_lowercase)
    return F.when(F.octet_length(c) == F.length(c), kept) \
            .otherwise(F.regexp_replace(kept, _NON_ASCII_PATTERN, ""))


def normalize_name(c) -> Column:
    """Name form used for city, make and model: delete, then lower-case."""
    return _delete_and_lower(_col(c), _ASCII_DELETED_FROM_NAMES)


def normalize_text(c) -> Column:
    """Free-text form used for the description: as names, keeping underscores."""
    return _delete_and_lower(_col(c), _ASCII_DELETED_FROM_TEXT)


def truncate_text(c, width: int) -> Column:
    """First ``width`` characters (code points) of a string; null stays null."""
    return F.substring(_col(c), 1, width)


def row_digest(df: DataFrame) -> Column:
    """128-bit digest of all columns of ``df``, which must be numbers, texts, dates or times; equal rows have equal ones.

    It stands for a wide row where rows are compared, so that only the digest is shuffled.
    """
    def text(name: str) -> Column:
        c, kind = F.col(name), df.schema[name].dataType
        if isinstance(kind, T.TimestampType):
            c = F.unix_micros(c)  # local times may occur twice
        elif isinstance(kind, (T.FloatType, T.DoubleType)):
            c = c + F.lit(0.0).cast(kind)  # -0.0 equals 0.0
        return c.cast("string")

    # Lengths keep neighbouring values apart, and a missing value has none.
    return F.md5(F.concat(*[F.coalesce(F.concat(F.octet_length(text(c)).cast("string"), F.lit(":"), text(c)), F.lit("-"))
                            for c in df.columns]))
