"""Days in UTC, and dates held as text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A calendar date written YYYY-MM-DD; there is no year 0.
DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def utc_date(df: DataFrame, column: str) -> Column:
    """The date in UTC, whatever the session's time zone; times without a zone are in UTC."""
    if isinstance(df.schema[column].dataType, T.TimestampNTZType):
        return F.col(column).cast("date")
    return F.date_from_unix_date(F.floor(F.unix_seconds(column) / 86400).cast("int"))


def parse_date(c) -> Column:
    """Date of text written YYYY-MM-DD, else null (also for days that no month has)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))
