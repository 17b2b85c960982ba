"""Column lists and schemas of the listing tables."""

from pyspark.sql import types as T

# The 35 data columns of a raw dealer export, in export order.
RAW_COLUMNS = [
    "vin", "back_legroom", "body_type", "city", "daysonmarket", "dealer_zip",
    "description", "engine_cylinders", "engine_displacement", "engine_type",
    "exterior_color", "franchise_dealer", "fuel_type", "horsepower", "is_new",
    "latitude", "listed_date", "listing_id", "longitude", "major_options",
    "make_name", "maximum_seating", "mileage", "model_name", "owner_count",
    "power", "price", "seller_rating", "sp_id", "sp_name", "torque",
    "transmission", "trim_name", "wheel_system", "year",
]

# The 13 raw columns that cleaning uses.
CLEANING_INPUT_COLUMNS = [
    "vin", "daysonmarket", "price", "year", "engine_type", "city", "make_name",
    "model_name", "engine_cylinders", "engine_displacement", "power", "torque",
    "description",
]

# Columns of the cleaned listings table, in written order.
CLEANED_COLUMNS = list(CLEANING_INPUT_COLUMNS)

CLEANED_SCHEMA = T.StructType([
    T.StructField("vin", T.StringType()),
    T.StructField("daysonmarket", T.IntegerType()),
    T.StructField("price", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("engine_type", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("make_name", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("engine_cylinders", T.IntegerType()),
    T.StructField("engine_displacement", T.FloatType()),
    T.StructField("power", T.FloatType()),
    T.StructField("torque", T.FloatType()),
    T.StructField("description", T.StringType()),
])

# The store that earlier loads wrote keeps year and days on market as text.
STORED_SCHEMA = T.StructType([
    T.StructField(f.name, T.StringType() if f.name in ("year", "daysonmarket") else f.dataType)
    for f in CLEANED_SCHEMA.fields
])

RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in RAW_COLUMNS]
    + [T.StructField("source_file", T.StringType()),
       T.StructField("ingested_at", T.TimestampType())]
)

MODEL_STATS_SCHEMA = T.StructType([
    T.StructField("make_name", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("min_price", T.FloatType()),
    T.StructField("max_price", T.FloatType()),
    T.StructField("avg_price", T.DoubleType()),
    T.StructField("total_years", T.LongType()),
    T.StructField("years_available", T.ArrayType(T.IntegerType())),
])

ENGINE_REPORT_SCHEMA = T.StructType([
    T.StructField("bin_hp", T.LongType()),
    T.StructField("bin_disp", T.LongType()),
    T.StructField("avg_price", T.DoubleType()),
    T.StructField("max_horsepower", T.DoubleType()),
    T.StructField("top_model", T.StringType()),
])
