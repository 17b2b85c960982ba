"""Job entry points over a data folder.

Every function here takes a Spark session and the path of a data folder
holding the tables described in :mod:`carlake.sources.tables`, runs one job
over the whole tables and returns its result as a DataFrame.  Jobs that write
tables write them under a fresh run folder in the session's shared
checkpoint folder (see :mod:`carlake.plans.workspace`) and return what they
wrote, read back from storage.

Parameters that a job takes (a model year, a make text, a sample fraction)
have the defaults that the scheduled runs use; the underlying functions in
:mod:`carlake.operators` and :mod:`carlake.plans.loads` take any value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlake.functions import utc_date
from carlake.operators import (
    cleaning,
    clusters,
    engine_specs,
    engines,
    estimates,
    history,
    market,
    models,
    price_model,
    profiling,
    quality,
    sampling,
    supply,
    vin_checks,
)
from carlake.operators.cleaning import conform_store
from carlake.plans import compaction, listing_history, loads, withdrawals
from carlake.plans.workspace import new_run_dir
from carlake.schema import CLEANING_INPUT_COLUMNS
from carlake.sources import catalog, csv
from carlake.sources.tables import read_cleaned, read_table, table_path, write_by_year
from carlake.streaming import listings as listing_streams
from carlake.streaming import dealer_alerts, price_alerts

# Defaults of the scheduled runs.
CHUNK_YEAR = 2018
MAKE_TEXT = "Tar"
RELOAD_YEARS = (2018, 2019)
#: Listings that landed before this time train the price model; it predicts the others.
TRAIN_BEFORE = "2020-11-01 00:00:00"
#: Month (UTC) whose landings are withdrawn as faulty.
FAULTY_MONTH = "2020-06-01"


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "car_listings")


def _store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_store")


# ---------------------------------------------------------------- loads

def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all raw listings into a new year-partitioned table; return the table."""
    path = new_run_dir(spark, "cleaned")
    loads.load_listings(_raw(spark, data_dir), path)
    return read_cleaned(spark, path)


def clean_listings_year(spark: SparkSession, data_dir: str, year: int = CHUNK_YEAR) -> DataFrame:
    """Load one model year (a year chunk) and return that year's partition."""
    path = new_run_dir(spark, "cleaned")
    loads.load_listings(_raw(spark, data_dir), path, years=[year])
    return read_cleaned(spark, path).where(F.col("year") == year)


def clean_listings_make(spark: SparkSession, data_dir: str, make: str = MAKE_TEXT) -> DataFrame:
    """Append the cleaned listings of makes containing ``make``; return them."""
    path = new_run_dir(spark, "cleaned")
    loads.load_listings(_raw(spark, data_dir), path, make=make)
    return read_cleaned(spark, path)


def _seed_with_store(spark: SparkSession, data_dir: str) -> str:
    path = new_run_dir(spark, "cleaned")
    write_by_year(conform_store(_store(spark, data_dir)), path, mode="overwrite")
    return path


def reload_listing_years(spark: SparkSession, data_dir: str,
                         years=RELOAD_YEARS) -> DataFrame:
    """Reload chosen years from raw rows into the stored table; return the table."""
    path = _seed_with_store(spark, data_dir)
    loads.reload_years(_raw(spark, data_dir), path, years)
    return read_cleaned(spark, path)


def resume_listing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw years the stored table lacks; return the appended rows."""
    path = _seed_with_store(spark, data_dir)
    return loads.resume_load(_raw(spark, data_dir), path)


def merge_into_listing_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert cleaned raw listings into the stored table; return the table."""
    path = _seed_with_store(spark, data_dir)
    loads.merge_listings(cleaning.clean_listings(_raw(spark, data_dir)), path)
    return read_cleaned(spark, path)


def withdraw_faulty_exports(spark: SparkSession, data_dir: str, month: str = FAULTY_MONTH) -> DataFrame:
    """Merge all raw listings into the stored table, then take out those that landed in ``month``; return the table."""
    path, kept = _seed_with_store(spark, data_dir), new_run_dir(spark, "replaced")
    raw = _raw(spark, data_dir)
    withdrawals.keep_replaced_rows(raw, path, kept)
    loads.merge_listings(cleaning.clean_listings(raw), path)
    faulty = F.trunc(utc_date(raw, "ingested_at"), "month") == F.lit(month).cast("date")
    for _ in range(2):  # the second withdrawal finds nothing left to undo
        withdrawals.withdraw_listings(raw.where(faulty), raw.where(~faulty), kept, path)
    return read_cleaned(spark, path)


def fill_missing_engine_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored table with missing engine figures filled in as a new table; return it."""
    path = new_run_dir(spark, "completed")
    engine_specs.fill_missing_engine_specs(_store(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def compact_listing_table(spark: SparkSession, data_dir: str, loads_kept: int = 4) -> DataFrame:
    """Store the table in several appended loads, merge their files, and count them per year."""
    path = new_run_dir(spark, "stored")
    store = _store(spark, data_dir).select(*CLEANING_INPUT_COLUMNS)
    for i in range(loads_kept):
        part = store.where(F.pmod(F.xxhash64("vin", "price", "city"), F.lit(loads_kept)) == i)
        part.write.mode("append").partitionBy("year").parquet(path)
    before = new_run_dir(spark, "file-counts")
    compaction.file_counts(spark, path).write.parquet(before)
    compaction.compact_table(spark, path)
    after = compaction.file_counts(spark, path).select("year", "rows", F.col("files").alias("files_after"))
    return spark.read.parquet(before).select("year", F.col("files").alias("files_before")).join(after, "year").select(
        "year", "rows", "files_before", "files_after")


def standardize_listing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned name, text and engine columns for every raw row."""
    return cleaning.standardize_listing_fields(_raw(spark, data_dir))


def dedupe_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ``(year, vin)`` of the stored table, year compared as text."""
    return cleaning.dedupe_by_key(_store(spark, data_dir), ["year", "vin"])


# ---------------------------------------------------------------- model report

def model_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings, price range, mean price and sorted years per make and model of the stored table."""
    return models.model_stats(_store(spark, data_dir))


def make_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model report nested per make, models ordered by name."""
    return models.make_report(models.model_stats(_store(spark, data_dir)))


def registered_make_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model report restricted to makes found in the registry of makes."""
    return models.registered_make_stats(models.model_stats(_store(spark, data_dir)),
                                        read_table(spark, data_dir, "car_makes"))


def top_models_per_make(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The most-listed models of each make, ranked by the model report's counts."""
    return models.top_models_per_make(models.model_stats(_store(spark, data_dir)), k)


def make_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make-level rollup of the model report, each listing weighted once."""
    return models.make_price_summary(_store(spark, data_dir))


def distinct_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct makes among complete stored rows."""
    return models.distinct_makes(_store(spark, data_dir))


def valid_make_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows whose make is lower-case words joined by single blanks or hyphens."""
    return models.valid_make_listings(_store(spark, data_dir))


def model_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per make, model and parsed year, over the groups the model report keeps."""
    return models.model_year_counts(_store(spark, data_dir))


def raw_model_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw listings and report model statistics in one plan."""
    return models.model_stats(cleaning.clean_listings(_raw(spark, data_dir)))


def export_model_stats_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the model report as one JSON-lines file; return the file read back."""
    path = new_run_dir(spark, "model-stats-json")
    stats = models.model_stats(_store(spark, data_dir))
    models.export_json(stats, path)
    return models.model_stats_from_json(spark, path)


# ---------------------------------------------------------------- engine reports

# Catalog name under which the SQL engine report registers the stored listings.
LISTINGS_TABLE = "listings"


def register_listing_table(spark: SparkSession, data_dir: str,
                           name: str = LISTINGS_TABLE) -> DataFrame:
    """Declare the stored listings as an external table and read it by name."""
    return catalog.register_external_table(spark, name, table_path(data_dir, "listing_store"))


def engine_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid engine report of the stored table: mean price, top power, top model per cell."""
    return engines.engine_groups(_store(spark, data_dir))


def engine_groups_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SQL engine report over the stored listings registered as a catalog table."""
    register_listing_table(spark, data_dir)
    return engines.engine_groups_sql(spark, LISTINGS_TABLE)


def similar_engines(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each distinct engine, the stored listings within ten percent on both figures."""
    return engines.similar_engines(_store(spark, data_dir))


def most_powerful_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows reaching their cell's top power in the SQL report's cells."""
    return engines.most_powerful_listings(_store(spark, data_dir))


def rank_models_in_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted stored row ranked within its cell by power, then model."""
    return engines.rank_models_in_bins(_store(spark, data_dir))


def top_models_per_bin(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most powerful accepted stored rows of each cell."""
    return engines.top_models_per_bin(_store(spark, data_dir), k)


def assign_engine_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows with a positive engine and their power and displacement cells."""
    return engines.assign_engine_bins(_store(spark, data_dir))


def engine_bin_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell of the SQL report: listings, mean whole-dollar price, top power."""
    return engines.engine_bin_stats(_store(spark, data_dir))


def engine_report_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells where the grid report and the SQL report disagree."""
    return engines.engine_report_diff(engine_groups(spark, data_dir),
                                      engine_groups_sql(spark, data_dir))


def raw_engine_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw listings and build the grid engine report in one plan."""
    return engines.engine_groups(cleaning.clean_listings(_raw(spark, data_dir)))


def engine_similarity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitive clusters of engines linked by the ten-percent rule."""
    return clusters.engine_similarity_clusters(_store(spark, data_dir))


# ---------------------------------------------------------------- quality

def available_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct integer model years of the raw listings."""
    return quality.available_years(_raw(spark, data_dir))


def load_counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model year: raw rows, rows a load writes, duplicates it drops."""
    return quality.load_counts_by_year(_raw(spark, data_dir))


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years found, years loaded and rows written by a full load of the raw listings."""
    return quality.ingest_summary(_raw(spark, data_dir))


def quarantine_invalid_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw rows failing a rule, with reasons, apart from the cleaned table."""
    path = new_run_dir(spark, "quarantine")
    quality.quarantine_reasons(_raw(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def listing_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and unparsable values per raw column that cleaning uses."""
    return quality.listing_quality_report(_raw(spark, data_dir))


def duplicate_vin_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ``(year, vin)`` pairs on two or more rows and how they repeat."""
    return quality.duplicate_vin_report(_raw(spark, data_dir))


def cross_year_vins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw VINs carried under two or more model years."""
    return quality.cross_year_vins(_raw(spark, data_dir))


def make_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw make spellings that the name form merges."""
    return quality.make_name_variants(_raw(spark, data_dir))


def cleaned_table_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row validation of the stored cleaned table."""
    return quality.cleaned_table_check(_store(spark, data_dir))


def validate_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record counts, malformed and repeated records of every delivered CSV file."""
    return csv.validate_csv_contents(read_table(spark, data_dir, "csv_exports"))


# ---------------------------------------------------------------- samples and profiles

def preview_listings(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """First raw listings by listing number, then landing time; texts cut to 50."""
    raw = _raw(spark, data_dir).select("listing_id", "ingested_at", *CLEANING_INPUT_COLUMNS)
    order = [F.col("listing_id").try_cast("decimal(38,0)").asc_nulls_last(),
             F.col("ingested_at").asc_nulls_last()]
    return profiling.preview(raw, order, n=n)


def sample_listings(spark: SparkSession, data_dir: str, fraction: float = 0.25) -> DataFrame:
    """Keyed Bernoulli sample of the raw listings by landing key."""
    return sampling.sample_rows(_raw(spark, data_dir), fraction, keys=sampling.LANDING_KEY)


def sample_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and model-report groups a keyed sample keeps at several fractions."""
    return sampling.sample_coverage(_store(spark, data_dir))


def approx_model_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per make and model estimated from a ten-percent keyed sample."""
    return sampling.approx_model_counts(_store(spark, data_dir))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and data files of the stored table."""
    return profiling.table_profile(_store(spark, data_dir))


def approx_distinct_vins_per_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct vehicles per make of the stored table."""
    return estimates.approx_distinct_vins_per_make(_store(spark, data_dir))


def approx_model_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile price per make and model."""
    return estimates.approx_model_price_quantiles(_store(spark, data_dir))


def price_power_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per make, the least-squares line of price against horsepower."""
    return estimates.price_power_fit(_store(spark, data_dir))


# ---------------------------------------------------------------- streaming

def _stream_of(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    # The pattern matches a table stored as one file as well as a folder of part files.
    path = f"{data_dir}/{table}.parquet"
    return listing_streams.file_stream(spark, f"{path}*", schema=spark.read.parquet(path).schema)


def _await(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def stream_clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the landed raw rows incrementally; return the cleaned table written so far."""
    run = new_run_dir(spark, "stream-clean")
    _await(listing_streams.start_clean_listings(
        _stream_of(spark, data_dir, "car_listings"), f"{run}/table", f"{run}/checkpoint"))
    return read_cleaned(spark, f"{run}/table")


def stream_load_counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-year load counts kept by streaming queries over landed raw rows."""
    run = new_run_dir(spark, "stream-load-counts")
    _await(listing_streams.start_load_counts(
        _stream_of(spark, data_dir, "car_listings"), f"{run}/rows", f"{run}/keys",
        f"{run}/checkpoint"))
    return listing_streams.read_load_counts(spark, f"{run}/rows", f"{run}/keys")


def stream_model_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model report kept current by a streaming query over landed stored rows."""
    run = new_run_dir(spark, "stream-model-stats")
    _await(listing_streams.start_model_stats(
        _stream_of(spark, data_dir, "listing_store"), f"{run}/report", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/report")


def stream_engine_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grid engine report kept current by a streaming query."""
    run = new_run_dir(spark, "stream-engine-groups")
    _await(listing_streams.start_engine_groups(
        _stream_of(spark, data_dir, "listing_store"), f"{run}/report", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/report")


def stream_merge_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge landed raw rows batch by batch into the stored table; return the table."""
    path = _seed_with_store(spark, data_dir)
    run = new_run_dir(spark, "stream-merge")
    _await(listing_streams.start_merge_listings(
        _stream_of(spark, data_dir, "car_listings"), path, f"{run}/checkpoint"))
    return read_cleaned(spark, path)


def stream_price_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price cut of a listing, from a stream of raw rows in any order."""
    run = new_run_dir(spark, "stream-price-drops")
    _await(price_alerts.start_price_drop_alerts(
        _stream_of(spark, data_dir, "car_listings"), f"{run}/alerts", f"{run}/checkpoint"))
    return price_alerts.read_price_drop_alerts(spark, f"{run}/alerts")


def stream_silent_dealer_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dealers without new rows for more than 30 days, from a stream of raw rows in any order."""
    run = new_run_dir(spark, "stream-silent-dealers")
    _await(dealer_alerts.start_silent_dealer_alerts(
        _stream_of(spark, data_dir, "car_listings"), f"{run}/dealers", f"{run}/checkpoint"))
    return dealer_alerts.read_silent_dealer_alerts(spark, f"{run}/dealers")


# ---------------------------------------------------------------- histories and dealers

def build_listing_history(spark: SparkSession, data_dir: str, deliveries: int = 3) -> DataFrame:
    """Store the history of all raw listings from several deliveries, the last of them given twice; return it."""
    path = new_run_dir(spark, "listing-history")
    raw = _raw(spark, data_dir)
    # Export files of all days are dealt to the deliveries, so later ones hold earlier sightings.
    delivery = F.pmod(F.xxhash64("source_file"), F.lit(deliveries))
    listing_history.start_listing_history(raw.where(delivery == 0), path)
    for i in [*range(1, deliveries), deliveries - 1]:
        listing_history.extend_listing_history(raw.where(delivery == i), path)
    return listing_history.read_listing_history(spark, path)


def listing_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last price and days on market of raw listings landed more than once."""
    return history.listing_price_changes(_raw(spark, data_dir))


def dealer_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, listings, vehicles, makes and mean price per dealer of the raw listings."""
    return history.dealer_inventory(_raw(spark, data_dir))


def make_registry_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed makes against the registry of makes, by name form."""
    return history.make_registry_coverage(_raw(spark, data_dir),
                                          read_table(spark, data_dir, "car_makes"))


def late_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing month, raw rows listed more than a year before they landed."""
    return history.late_listings(_raw(spark, data_dir))


# ---------------------------------------------------------------- markets

def rate_listing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current listing's price against the median of the same make, model and year."""
    return market.rate_listing_prices(_raw(spark, data_dir))


def nearby_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comparable cars within 160 kilometres of each current listing."""
    return market.nearby_alternatives(_raw(spark, data_dir))


def city_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supply, days on the market and favourite words per city, model year and price band."""
    return market.city_market_report(_store(spark, data_dir))


def used_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly price index over cars of the same make, model and year."""
    return market.used_price_index(_raw(spark, data_dir))


def sell_through_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many stored cars have left the market since, per make and model."""
    return market.sell_through_report(_store(spark, data_dir), _raw(spark, data_dir))


def option_price_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """What cars with each option cost against the same cars without it."""
    return market.option_price_premiums(_raw(spark, data_dir))


def daily_market_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cars on offer per day and make, with those that came and those about to go."""
    return supply.daily_market_supply(_raw(spark, data_dir))


def verify_listings_by_vin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw listings whose make or model year is missing or contradicts their VIN."""
    return vin_checks.verify_listings_by_vin(_raw(spark, data_dir))


def predict_listing_prices(spark: SparkSession, data_dir: str, train_before: str = TRAIN_BEFORE) -> DataFrame:
    """Train and store a price model on earlier listings; predict the prices of later ones with it."""
    path = new_run_dir(spark, "price-model")
    listings = price_model.first_listings(_raw(spark, data_dir))
    # Times without a zone are in UTC.
    earlier = F.col("ingested_at") < F.lit(train_before).cast(listings.schema["ingested_at"].dataType)
    price_model.train_price_model(listings.where(earlier), path)
    return price_model.predict_prices(listings.where(~earlier), path)
