"""A model of asking prices, trained on earlier listings.

The logarithm of the price is a sum over what is known of a car: its make, model, year,
trim and so on, and a few numbers such as mileage.  Values are hashed into a fixed
number of features, so there is no list of known values to grow with the data.  A value
that is missing or was never seen adds nothing, and the rest still gives a price.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlake.functions import extract_power, normalize_name, parse_decimal, parse_int
from carlake.operators.cleaning import dedupe_by_key

#: Features are dealt to this many places.
FEATURES = 1 << 15
_NAMES = ("body_type", "fuel_type", "wheel_system", "trim_name", "is_new", "transmission", "engine_type")


def first_listings(raw: DataFrame) -> DataFrame:
    """The first landing of each listing, if its price is a decimal number above 0, with all columns."""
    first = dedupe_by_key(raw, ["listing_id"], (F.col("ingested_at").asc_nulls_last(),))
    return first.where(parse_decimal("price") > 0)


def price_features(listings: DataFrame) -> DataFrame:
    """What the model looks at, ``listing_id`` and the price as a number; the price is no feature."""
    make, model, year = normalize_name("make_name"), normalize_name("model_name"), parse_int("year")
    mileage, power = parse_decimal("mileage"), extract_power("power")

    def known(value):
        return F.coalesce(value.cast("double"), F.lit(0.0))

    return listings.select(
        "listing_id", parse_decimal("price").alias("price"),
        make.alias("make"), F.concat_ws("/", make, model).alias("model"), year.cast("string").alias("model_year"),
        F.concat_ws("/", make, model, year).alias("car"), *[normalize_name(c).alias(c) for c in _NAMES],
        # Missing numbers are a value of their own.
        F.when(mileage.isNull(), "missing").alias("no_mileage"), F.when(power.isNull(), "missing").alias("no_power"),
        known(F.log1p(F.greatest(mileage, F.lit(0.0))) / 10).alias("log_mileage"),
        known(F.greatest(mileage, F.lit(0.0)) / 100_000).alias("mileage"), known(F.log1p(power) / 10).alias("log_power"))


def train_price_model(listings: DataFrame, path: str) -> None:
    """Learn from ``listings`` (see :func:`first_listings`) and store the model at ``path``."""
    rows = price_features(listings).withColumn("label", F.log("price"))
    inputs = [c for c in rows.columns if c not in ("listing_id", "price", "label")]
    pipeline = Pipeline(stages=[
        FeatureHasher(inputCols=inputs, outputCol="features", numFeatures=FEATURES),
        LinearRegression(regParam=0.001, maxIter=60, solver="l-bfgs", standardization=False)])
    pipeline.fit(rows).write().overwrite().save(path)


def predict_prices(listings: DataFrame, path: str) -> DataFrame:
    """``listing_id``, ``price`` and the ``predicted_price`` of the model stored at ``path``."""
    model = PipelineModel.load(path)
    # Far beyond any price, so that strange numbers in a row still give a finite one above 0.
    within = F.greatest(F.least(F.col("prediction"), F.lit(50.0)), F.lit(-50.0))
    return model.transform(price_features(listings)).select("listing_id", "price", F.exp(within).alias("predicted_price"))
