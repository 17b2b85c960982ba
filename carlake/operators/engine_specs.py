"""Fill in engine figures that stored listings lack, from cars with the same engine."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlake.functions import is_positive
from carlake.operators.joins import broadcast_if_small
from carlake.schema import CLEANED_COLUMNS

SPECS = ("engine_cylinders", "engine_displacement", "power", "torque")
ENGINE = ("make_name", "model_name", "engine_type")
# Bytes of a row of medians: three names, a year and four numbers.
_MEDIAN_BYTES = 192


def _medians(known: DataFrame, keys: Sequence[str], prefix: str) -> DataFrame:
    """Lower median of each known figure per ``keys``.

    Spark gathers how often each distinct figure occurs, not the rows, so a large group does no harm.
    """
    return known.groupBy(*keys).agg(*[
        F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {s})").alias(f"{prefix}{s}") for s in SPECS])


def fill_missing_engine_specs(stored: DataFrame) -> DataFrame:
    """Stored rows with missing engine figures replaced by the median of cars with the same engine and year.

    Null, NaN, zero and negative figures are missing.  Where no car of that year has a figure, those of
    all years count; where none has, it stays as it is.  ``filled`` names the replaced columns.
    """
    known = stored.select(*ENGINE, "year", *[F.when(is_positive(s), F.col(s)).alias(s) for s in SPECS]).dropna(subset=ENGINE)
    of_year = _medians(known, [*ENGINE, "year"], "year_")
    medians = of_year.join(_medians(known, ENGINE, "any_"), list(ENGINE)).select(
        *[F.col(c).alias(f"of_{c}") for c in (*ENGINE, "year")],
        # A missing year equals no other, so only the figures of all years count for it.
        *[F.coalesce(F.when(F.col("year").isNotNull(), F.col(f"year_{s}")), f"any_{s}").alias(f"median_{s}") for s in SPECS])
    same = F.col("year").eqNullSafe(F.col("of_year"))
    for c in ENGINE:
        same = same & (F.col(c) == F.col(f"of_{c}"))
    rows = stored.select(*CLEANED_COLUMNS).join(broadcast_if_small(medians, _MEDIAN_BYTES), same, "left")
    types = dict(stored.dtypes)

    def replaced(spec: str):
        return ~F.coalesce(is_positive(spec), F.lit(False)) & F.col(f"median_{spec}").isNotNull()

    return rows.select(
        *[F.when(replaced(c), F.col(f"median_{c}").cast(types[c])).otherwise(F.col(c)).alias(c) if c in SPECS else F.col(c)
          for c in CLEANED_COLUMNS],
        F.array_compact(F.array(*[F.when(replaced(s), F.lit(s)) for s in SPECS])).alias("filled"))
