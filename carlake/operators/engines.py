"""Engine reports: listings grouped by similar power and displacement.

Cells form a logarithmic grid with a ten-percent ratio:
``bin = floor(ln(x) / ln(1.1))`` for horsepower and for displacement, so the
members of a cell are within ten percent of each other.  The grid is bounded
by the range of 32-bit floats, so the number of cells does not grow with the
data; the reports are one row per cell.

Two forms of the report exist, with different rules that both stay:

* :func:`engine_groups` - fractional prices; a row needs a model name and a
  price that is a decimal number;
* :func:`engine_groups_sql` - the SQL form over a catalog table; prices are
  truncated to whole dollars, a row needs only some price text, rows
  without a model or with an unparsable price still count for the top power
  and top model, and rows come sorted by cell.

The most powerful model of a cell is the smallest model name among the rows
reaching the cell's top power.  It is computed in two aggregation steps: rows
are first reduced to one row per (cell, power, model) by a hash aggregation
with map-side partial aggregation, then the per-cell winner is taken over
those few rows.  A cell holding a large share of the rows therefore never
sits whole on one task.

:func:`similar_engines` applies the ten-percent rule itself rather than the
grid: for each distinct engine, the listings within ten percent of it on both
power and displacement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carlake.functions import (
    ENGINE_RATIO,
    is_decimal_text,
    is_positive,
    log_bin,
    parse_decimal,
    parse_whole_dollars,
    within_ratio,
)

from carlake.operators.joins import broadcast_if_small
from carlake.plans.workspace import shared_dir

CELL = ["bin_hp", "bin_disp"]


def _positive_engine(listings: DataFrame) -> DataFrame:
    return listings.where(is_positive("power") & is_positive("engine_displacement"))


def accepted_for_grid(listings: DataFrame) -> DataFrame:
    """Rows the grid report accepts: model present, positive engine, decimal price."""
    return _positive_engine(listings).where(
        F.col("model_name").isNotNull() & is_decimal_text("price"))


def accepted_for_sql(listings: DataFrame) -> DataFrame:
    """Rows the SQL report accepts: positive engine and some price text."""
    return _positive_engine(listings).where(F.col("price").isNotNull())


def with_cells(df: DataFrame, ratio: float = ENGINE_RATIO) -> DataFrame:
    return df.withColumns({"bin_hp": log_bin("power", ratio),
                           "bin_disp": log_bin("engine_displacement", ratio)})


def assign_engine_bins(listings: DataFrame, ratio: float = ENGINE_RATIO) -> DataFrame:
    """Attach the power and displacement cells to rows with a positive engine."""
    return with_cells(
        _positive_engine(listings).select(
            "vin", "year", "make_name", "model_name", "price", "power",
            "engine_displacement"), ratio)


def _top_model_struct(power="horsepower", model="model_name"):
    # Smallest struct = greatest power, then a present model, then the smallest
    # name.  The is-null field puts missing names last (Spark orders nulls first).
    return F.struct((-F.col(power)).alias("neg_power"),
                    F.col(model).isNull().alias("no_model"),
                    F.col(model).alias("model_name"))


def _cell_report(per_model: DataFrame) -> DataFrame:
    """Per cell from (cell, horsepower, model, price_sum, priced) rows."""
    return (per_model.groupBy(*CELL)
            .agg(F.try_divide(F.sum("price_sum"), F.sum("priced")).alias("avg_price"),
                 F.max("horsepower").alias("max_horsepower"),
                 F.min(_top_model_struct()).getField("model_name").alias("top_model")))


def engine_groups(listings: DataFrame, ratio: float = ENGINE_RATIO) -> DataFrame:
    """Grid report: mean price, top power and most powerful model per cell."""
    rows = with_cells(accepted_for_grid(listings), ratio).select(
        *CELL, F.col("power").cast("double").alias("horsepower"), "model_name",
        parse_decimal("price", "double").alias("price"))
    per_model = (rows.groupBy(*CELL, "horsepower", "model_name")
                 .agg(F.sum("price").alias("price_sum"),
                      F.count("price").alias("priced")))
    return _cell_report(per_model)


# The SQL form of the report.  ``{table}`` is a catalog table of cleaned
# listings; ``{ratio}`` the cell ratio.  Whole-dollar prices come from decimal
# text truncated toward zero.
ENGINE_GROUPS_SQL = r"""
WITH accepted AS (
  SELECT model_name,
         CASE WHEN price RLIKE '^[+-]?[0-9]+(\\.[0-9]+)?\\z'
              THEN NULLIF(TRY_CAST(price AS DOUBLE) - TRY_CAST(price AS DOUBLE) % 1, DOUBLE('NaN')) END AS price_int,
         CAST(power AS DOUBLE) AS horsepower,
         CAST(engine_displacement AS DOUBLE) AS displacement
  FROM {table}
  WHERE power > 0 AND NOT isnan(power)
    AND engine_displacement > 0 AND NOT isnan(engine_displacement)
    AND price IS NOT NULL
),
binned AS (
  SELECT model_name, price_int, horsepower,
         FLOOR(LN(horsepower) / LN({ratio})) AS bin_hp,
         FLOOR(LN(displacement) / LN({ratio})) AS bin_disp
  FROM accepted
),
per_model AS (
  SELECT bin_hp, bin_disp, horsepower, model_name,
         SUM(price_int) AS price_sum, COUNT(price_int) AS priced
  FROM binned
  GROUP BY bin_hp, bin_disp, horsepower, model_name
)
SELECT bin_hp, bin_disp,
       TRY_DIVIDE(SUM(price_sum), SUM(priced)) AS avg_price,
       MAX(horsepower) AS max_horsepower,
       MIN(NAMED_STRUCT('neg_power', -horsepower,
                        'no_model', model_name IS NULL,
                        'model_name', model_name)).model_name AS top_model
FROM per_model
GROUP BY bin_hp, bin_disp
ORDER BY bin_hp, bin_disp
"""


def engine_groups_sql(spark: SparkSession, table: str, ratio: float = ENGINE_RATIO) -> DataFrame:
    """SQL report over the catalog table ``table``, sorted by cell."""
    return spark.sql(ENGINE_GROUPS_SQL.format(table=table, ratio=repr(float(ratio))))


def _sql_rows(listings: DataFrame, ratio: float) -> DataFrame:
    return with_cells(accepted_for_sql(listings), ratio).select(
        *CELL, "model_name", F.col("power").cast("double").alias("horsepower"),
        "price", parse_whole_dollars("price").alias("price_int"))


def engine_bin_stats(listings: DataFrame, ratio: float = ENGINE_RATIO) -> DataFrame:
    """Per cell of the SQL report: listings, mean whole-dollar price, top power."""
    return (_sql_rows(listings, ratio).groupBy(*CELL)
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.avg("price_int").alias("avg_price"),
                 F.max("horsepower").alias("max_horsepower")))


def most_powerful_listings(listings: DataFrame, ratio: float = ENGINE_RATIO) -> DataFrame:
    """Every accepted row reaching its cell's top power (ties and repeats kept).

    The per-cell maxima are few (bounded by the grid); they are measured and
    broadcast to the rows when they fit the broadcast threshold, otherwise
    joined back by a shuffled join that adaptive execution splits when a
    cell is skewed.
    """
    rows = _sql_rows(listings, ratio)
    tops = broadcast_if_small(rows.groupBy(*CELL).agg(F.max("horsepower").alias("horsepower")))
    return (rows.join(tops, [*CELL, "horsepower"], "left_semi")
                .select(*CELL, "model_name", "horsepower", "price"))


def _rank_order():
    return [F.col("horsepower").desc(), F.col("model_name").asc_nulls_last()]


def top_models_per_bin(listings: DataFrame, k: int = 3, ratio: float = ENGINE_RATIO) -> DataFrame:
    """The ``k`` most powerful accepted rows of each cell, ranked 1..k.

    ``row_number() <= k`` is planned with a partial group limit before the
    shuffle, so each map task forwards at most ``k`` rows per cell.
    """
    w = Window.partitionBy(*CELL).orderBy(*_rank_order())
    return (_sql_rows(listings, ratio)
            .select(*CELL, "model_name", "horsepower")
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k))


# Rows of one (cell, power, model) group are emitted in chunks of this many
# ranks, so that a huge group is spread over several tasks.
RANK_CHUNK = 1 << 20


def rank_models_in_bins(listings: DataFrame, ratio: float = ENGINE_RATIO) -> DataFrame:
    """Number every accepted row of a cell by power desc, then model (nulls last).

    Output rows carry only the cell, model, power and rank, so rows equal in
    power and model are interchangeable.  The ranking is therefore computed
    over one row per (cell, power, model) with its count: a running sum gives
    the first rank of each group, and each group is expanded back into its
    consecutive ranks.  No cell is ever sorted whole on one task, and large
    groups are expanded in chunks spread over tasks.
    """
    groups = (_sql_rows(listings, ratio)
              .groupBy(*CELL, "horsepower", "model_name")
              .agg(F.count(F.lit(1)).alias("n")))
    w = (Window.partitionBy(*CELL).orderBy(*_rank_order())
         .rowsBetween(Window.unboundedPreceding, -1))
    starts = groups.withColumn("first_rank", F.coalesce(F.sum("n").over(w), F.lit(0)) + 1)
    chunks = (starts
              .withColumn("chunk", F.explode(F.sequence(
                  F.lit(0).cast("long"), F.floor((F.col("n") - 1) / RANK_CHUNK))))
              .repartition(*CELL, "horsepower", "model_name", "chunk"))
    lo = F.col("first_rank") + F.col("chunk") * RANK_CHUNK
    hi = F.least(F.col("first_rank") + F.col("n") - 1, lo + RANK_CHUNK - 1)
    return (chunks.select(*CELL, "model_name", "horsepower",
                          F.explode(F.sequence(lo, hi)).alias("rank"))
            .withColumn("rank", F.col("rank").cast("int")))


def attach_top_model(stats: DataFrame, ranked: DataFrame) -> DataFrame:
    """Join per-cell statistics to the rank-1 row of each cell's ranking.

    ``stats`` comes from :func:`engine_bin_stats`, ``ranked`` from
    :func:`top_models_per_bin` or :func:`rank_models_in_bins`; the result has
    the columns of the engine report.  Both sides hold one row per cell.
    """
    top = ranked.where(F.col("rank") == 1).select(*CELL, F.col("model_name").alias("top_model"))
    return stats.join(top, CELL).select(*CELL, "avg_price", "max_horsepower", "top_model")


def engine_report_diff(a: DataFrame, b: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Cells where two engine reports disagree (missing cell, price, power or model).

    Prices differ when they are further apart than ``rel_tol`` relative to
    the larger magnitude; null against non-null always counts as different.
    """
    sa = a.select(*CELL, F.col("avg_price").alias("a_avg_price"),
                  F.col("max_horsepower").alias("a_max_horsepower"),
                  F.col("top_model").alias("a_top_model"), F.lit(True).alias("_in_a"))
    sb = b.select(*CELL, F.col("avg_price").alias("b_avg_price"),
                  F.col("max_horsepower").alias("b_max_horsepower"),
                  F.col("top_model").alias("b_top_model"), F.lit(True).alias("_in_b"))
    j = sa.join(sb, CELL, "full_outer")
    pa, pb = F.col("a_avg_price"), F.col("b_avg_price")
    price_differs = F.when(pa.isNull() & pb.isNull(), F.lit(False)).when(
        pa.isNull() | pb.isNull(), F.lit(True)).otherwise(
        F.abs(pa - pb) > F.lit(rel_tol) * F.greatest(F.abs(pa), F.abs(pb)))
    differs = (F.col("_in_a").isNull() | F.col("_in_b").isNull() | price_differs
               | ~F.col("a_max_horsepower").eqNullSafe(F.col("b_max_horsepower"))
               | ~F.col("a_top_model").eqNullSafe(F.col("b_top_model")))
    return j.where(differs).select(*CELL, "a_avg_price", "b_avg_price", "a_max_horsepower",
                                   "b_max_horsepower", "a_top_model", "b_top_model")


# ---------------------------------------------------------------- ten-percent rule

def engine_nodes(listings: DataFrame) -> DataFrame:
    """One row per distinct (power, displacement) of the grid-accepted rows.

    Carries the row count, the price sum and the smallest model name (all
    rows of a node share its power, so that model is the node's top model).
    Reduced in two hash-aggregation steps, so a hot engine is pre-aggregated
    on every map task.
    """
    rows = accepted_for_grid(listings).select(
        "power", "engine_displacement", "model_name",
        parse_decimal("price", "double").alias("price"))
    per_model = (rows.groupBy("power", "engine_displacement", "model_name")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("price_sum")))
    return (per_model.groupBy("power", "engine_displacement")
            .agg(F.sum("n").alias("n"), F.sum("price_sum").alias("price_sum"),
                 F.min("model_name").alias("top_model")))


def _candidate_bins(c, ratio: float):
    # Cells that may hold a value within ``ratio`` of ``c``: one either side,
    # widened by a hair so that rounding in ln() cannot hide a neighbour.
    q = F.log(F.col(c).cast("double")) / F.log(F.lit(ratio))
    return F.sequence(F.floor(q - 1 - 1e-9), F.floor(q + 1 + 1e-9))


def similar_node_pairs(nodes: DataFrame, anchor_columns=(), ratio_num: int = 11,
                       ratio_den: int = 10) -> DataFrame:
    """(anchor, member) node pairs within the ratio on both power and displacement.

    Members are found by an equi-join on neighbouring grid cells followed by
    the exact test ``den * larger <= num * smaller``; no pair outside
    neighbouring cells is ever formed.  Every node pairs with itself.
    Member columns are prefixed ``m_``; anchors keep ``power``,
    ``engine_displacement`` and ``anchor_columns``.
    """
    ratio = ratio_num / ratio_den
    members = with_cells(nodes, ratio).select(
        F.col("bin_hp").alias("m_bin_hp"), F.col("bin_disp").alias("m_bin_disp"),
        F.col("power").alias("m_power"),
        F.col("engine_displacement").alias("m_displacement"),
        *[F.col(c).alias(f"m_{c}") for c in nodes.columns
          if c not in ("power", "engine_displacement")])
    anchors = (nodes.select("power", "engine_displacement", *anchor_columns)
               .withColumn("m_bin_hp", F.explode(_candidate_bins("power", ratio)))
               .withColumn("m_bin_disp", F.explode(_candidate_bins("engine_displacement", ratio))))
    return (anchors.join(members, ["m_bin_hp", "m_bin_disp"])
            .where(within_ratio("power", "m_power", ratio_num, ratio_den)
                   & within_ratio("engine_displacement", "m_displacement", ratio_num, ratio_den))
            .drop("m_bin_hp", "m_bin_disp"))


def similar_engines(listings: DataFrame) -> DataFrame:
    """For each distinct engine, the listings within ten percent on both figures.

    Counts, price sums and the top power per engine are hash aggregations
    over the (engine, member) pairs.  The top model is then the smallest name
    among the few pairs whose member reaches that top power, so the string
    minimum (a sort-based aggregation in Spark) only sees those pairs.

    The distinct engines are checkpointed, so the listings are read once.
    """
    shared_dir(listings.sparkSession)
    pairs = similar_node_pairs(engine_nodes(listings).checkpoint())
    key = ["power", "engine_displacement"]
    stats = (pairs.groupBy(*key)
             .agg(F.sum("m_n").alias("listings"),
                  (F.sum("m_price_sum") / F.sum("m_n")).alias("avg_price"),
                  F.max("m_power").alias("top_power")))
    at_top = stats.select(*key, F.col("top_power").alias("m_power"))
    winners = (pairs.join(at_top, [*key, "m_power"], "left_semi")
               .groupBy(*key).agg(F.min("m_top_model").alias("top_model")))
    return (stats.join(winners, key)
            .select(*key, "listings", "avg_price",
                    F.col("top_power").cast("double").alias("max_horsepower"), "top_model"))
