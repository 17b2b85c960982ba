"""The make and model report and the reports derived from it.

For each make and model of the cleaned listings: how many listings, at what
prices, in which model years.  Rows lacking a make, model, price or year are
left out before anything is parsed, so a listing whose price text is not a
number still counts as a listing but adds nothing to the price figures.
Groups without any parsed price, and the junk models ``true`` and ``false``
(boolean values that slipped into the model column upstream), are dropped.

Every report is one grouped aggregation with map-side partial aggregation,
so a make or model holding a large share of the rows is reduced on each
map task before the shuffle.  The year lists are bounded by the number of
distinct model years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carlake.functions import normalize_name, parse_decimal, parse_int
from carlake.schema import MODEL_STATS_SCHEMA

REPORT_KEYS = ["make_name", "model_name"]
JUNK_MODELS = ("true", "false")
# Well-formed cleaned make: lower-case words joined by single blanks or hyphens.
VALID_MAKE_PATTERN = r"^[a-z]+([ -][a-z]+)*\z"

_STAT_COLUMNS = ["count", "min_price", "max_price", "avg_price", "total_years",
                 "years_available"]


def complete_rows(listings: DataFrame) -> DataFrame:
    """Rows whose make, model, price and year are all present (nothing parsed)."""
    return listings.where(
        F.col("make_name").isNotNull() & F.col("model_name").isNotNull()
        & F.col("price").isNotNull() & F.col("year").isNotNull())


def parsed_report_rows(listings: DataFrame) -> DataFrame:
    """Complete rows with ``price_f`` (32-bit float) and ``year_i`` (int) parsed."""
    year = F.col("year")
    year_i = parse_int(year) if dict(listings.dtypes)["year"] == "string" else year.cast("int")
    return complete_rows(listings).select(
        "make_name", "model_name",
        parse_decimal("price", "float").alias("price_f"),
        year_i.alias("year_i"))


def kept_group(min_price="min_price", model="model_name"):
    """Groups that the report keeps: some parsed price and not a junk model."""
    return F.col(min_price).isNotNull() & ~F.col(model).isin(*JUNK_MODELS)


def model_stats(listings: DataFrame) -> DataFrame:
    """Count, price range, mean price and sorted model years per make and model."""
    return (
        parsed_report_rows(listings)
        .groupBy(*REPORT_KEYS)
        .agg(F.count(F.lit(1)).alias("count"),
             F.min("price_f").alias("min_price"),
             F.max("price_f").alias("max_price"),
             F.avg("price_f").alias("avg_price"),
             F.sort_array(F.collect_set("year_i")).alias("years_available"))
        .where(kept_group())
        .select(*REPORT_KEYS, "count", "min_price", "max_price", "avg_price",
                F.size("years_available").cast("long").alias("total_years"),
                "years_available")
    )


def make_report(stats: DataFrame) -> DataFrame:
    """One row per make holding the list of its models' statistics.

    The list is ordered by model name; flattening it gives ``stats`` back.
    """
    element = F.struct("model_name", *_STAT_COLUMNS)
    return (stats.groupBy("make_name")
                 .agg(F.sort_array(F.collect_list(element)).alias("models")))


def flatten_make_report(report: DataFrame) -> DataFrame:
    """Inverse of :func:`make_report`: one row per model again."""
    return (report.select("make_name", F.explode("models").alias("m"))
                  .select("make_name", "m.model_name", *[f"m.{c}" for c in _STAT_COLUMNS]))


def restrict_to_makes(stats: DataFrame, makes: DataFrame) -> DataFrame:
    """Report rows whose make occurs in ``makes`` (a semi-join: no row is repeated)."""
    return stats.join(makes.select("make_name"), "make_name", "left_semi")


def registered_make_stats(stats: DataFrame, makes: DataFrame) -> DataFrame:
    """Model statistics of makes found in the make registry (by name form)."""
    return restrict_to_makes(stats, makes.select(normalize_name("make_name").alias("make_name")))


def top_models_per_make(stats: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most-listed models of each make (count desc, then model name)."""
    w = Window.partitionBy("make_name").orderBy(F.col("count").desc(), F.col("model_name"))
    return (stats.select("make_name", "model_name", "count")
                 .withColumn("rank", F.row_number().over(w))
                 .where(F.col("rank") <= k))


def make_price_summary(listings: DataFrame) -> DataFrame:
    """Make-level rollup over the groups that the model report keeps.

    The mean price weighs every listing once; it is not a mean of model means.
    """
    per_model = (
        parsed_report_rows(listings)
        .groupBy(*REPORT_KEYS)
        .agg(F.count(F.lit(1)).alias("n"),
             F.count("price_f").alias("n_price"),
             F.sum(F.col("price_f").cast("double")).alias("sum_price"),
             F.min("price_f").alias("min_price"),
             F.max("price_f").alias("max_price"),
             F.collect_set("year_i").alias("years"))
        .where(kept_group())
    )
    return (per_model.groupBy("make_name")
            .agg(F.count(F.lit(1)).alias("models"),
                 F.sum("n").alias("listings"),
                 F.min("min_price").alias("min_price"),
                 F.max("max_price").alias("max_price"),
                 (F.sum("sum_price") / F.sum("n_price")).alias("avg_price"),
                 F.size(F.array_distinct(F.flatten(F.collect_list("years"))))
                  .cast("long").alias("total_years")))


def model_year_counts(listings: DataFrame) -> DataFrame:
    """Listings per make, model and parsed year, over the groups the report keeps."""
    per_year = (parsed_report_rows(listings)
                .groupBy(*REPORT_KEYS, "year_i")
                .agg(F.count(F.lit(1)).alias("listings"),
                     F.min("price_f").alias("min_price")))
    group = Window.partitionBy(*REPORT_KEYS)
    return (per_year
            .withColumn("group_min_price", F.min("min_price").over(group))
            .where(kept_group("group_min_price") & F.col("year_i").isNotNull())
            .select(*REPORT_KEYS, F.col("year_i").alias("year"), "listings"))


def distinct_makes(listings: DataFrame) -> DataFrame:
    """Distinct makes among complete rows, as exact text."""
    return complete_rows(listings).select("make_name").distinct()


def valid_make_listings(listings: DataFrame) -> DataFrame:
    """Rows whose make is lower-case words joined by single blanks or hyphens."""
    return listings.where(F.col("make_name").rlike(VALID_MAKE_PATTERN))


def export_json(report: DataFrame, path: str) -> None:
    """Write a report as exactly one JSON-lines file, replacing an earlier export.

    Meant for reports, whose size is bounded by their groups: the rows are
    computed in parallel and only the final write runs as one task.
    """
    report.repartition(1).write.mode("overwrite").json(path)


def model_stats_from_json(spark, path: str) -> DataFrame:
    """Read a JSON-lines export of the model report with the report's schema."""
    return spark.read.schema(MODEL_STATS_SCHEMA).json(path)
