"""Transitive engine clusters under the ten-percent rule.

Two distinct engines (power, displacement) are linked when both figures are
within ten percent (``10 * larger <= 11 * smaller``).  The rule is not
transitive; clusters are the connected components of the links, so every
accepted listing belongs to exactly one cluster.

The graph is contracted before components are computed: two engines in the
same cell of the ten-percent logarithmic grid are always linked (their
figures differ by less than the cell ratio, and 32-bit inputs cannot sit
closer to a cell edge than double rounding can blur), so each non-empty cell
is one vertex.  Cell-to-cell links come from the exact test on engine pairs
in neighbouring cells, reduced at once to distinct cell pairs.  The cell
graph is bounded by the grid, whatever the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlake.operators.engines import engine_nodes, similar_node_pairs, with_cells
from carlake.operators.graph import connected_components
from carlake.plans.workspace import shared_dir

# Cells are packed into one long: 21 bits per bin after an offset that keeps
# every bin a 32-bit float can reach non-negative.
_BIN_OFFSET = 1 << 20


def _cell_id(bin_hp, bin_disp):
    return ((F.col(bin_hp) + _BIN_OFFSET) * (1 << 21)) + (F.col(bin_disp) + _BIN_OFFSET)


def engine_similarity_clusters(listings: DataFrame) -> DataFrame:
    """One row per cluster, named by its smallest engine (power, then displacement).

    The distinct engines are checkpointed, so the listings are read once.
    """
    shared_dir(listings.sparkSession)
    nodes = with_cells(engine_nodes(listings)).withColumn(
        "cell", _cell_id("bin_hp", "bin_disp")).checkpoint()
    pairs = similar_node_pairs(nodes.drop("bin_hp", "bin_disp"), anchor_columns=["cell"])
    cell_edges = (pairs.where(F.col("cell") < F.col("m_cell"))
                       .select(F.col("cell").alias("a"), F.col("m_cell").alias("b"))
                       .distinct())
    components = connected_components(nodes.select(F.col("cell").alias("id")), cell_edges)
    labelled = nodes.join(components.withColumnRenamed("id", "cell"), "cell")
    return (labelled.groupBy("component")
            .agg(F.min(F.struct("power", "engine_displacement")).alias("name"),
                 F.count(F.lit(1)).alias("nodes"),
                 F.sum("n").alias("listings"),
                 (F.sum("price_sum") / F.sum("n")).alias("avg_price"),
                 F.max("power").cast("double").alias("max_horsepower"),
                 F.min(F.struct((-F.col("power")).alias("neg_power"),
                                F.col("top_model").alias("model_name")))
                  .getField("model_name").alias("top_model"))
            .select(F.col("name.power").alias("cluster_power"),
                    F.col("name.engine_displacement").alias("cluster_displacement"),
                    "nodes", "listings", "avg_price", "max_horsepower", "top_model"))
