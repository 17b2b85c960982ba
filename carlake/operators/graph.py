"""Connected components of an undirected graph held as DataFrames.

Uses the alternating large-star / small-star algorithm of Kiveris,
Lattanzi, Mirrokni, Rastogi and Vassilvitskii ("Connected Components in
MapReduce and Beyond", SoCC 2014), which converges in a logarithmic number
of rounds.  Each round is a few grouped aggregations and joins; the edge set
is checkpointed after every round so the lineage stays short and a lost
executor only costs the current round.

At convergence every component is a star around its smallest vertex, which
names the component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Edges that one task handles before it shuffles them.
TASK_EDGES = 500_000


def packed(df: DataFrame, task_rows: int = TASK_EDGES) -> DataFrame:
    """``df`` from a checkpoint, read by one task for about every ``task_rows`` rows.

    What many tasks made may be small.  Read by as many, it would leave the next shuffle
    with little but empty and tiny blocks.
    """
    df = df.checkpoint()
    return df.coalesce(df.count() // task_rows + 1)


def _undirected(pairs: DataFrame, tasks: int | None = None) -> DataFrame:
    """Both directions of each pair, without self loops or repeats, hash-partitioned by ``a``.

    ``tasks`` is how many tasks deal the pairs; a small graph dealt by many would
    leave the shuffle with little but empty and tiny blocks.

    Both directions come from one pass (an exploded pair), so the plan that
    produced ``pairs`` runs once.  The de-duplication reuses the partitioning
    by ``a``, and so do the per-vertex steps that follow it in the same round.
    """
    p = pairs.where(F.col("a") != F.col("b"))
    if tasks:
        p = p.coalesce(tasks)
    both = p.select(F.explode(F.array(
        F.struct(F.col("a").alias("a"), F.col("b").alias("b")),
        F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e"))
    return both.select("e.a", "e.b").repartition("a").dropDuplicates(["a", "b"])


def _large_star(e: DataFrame, tasks: int) -> DataFrame:
    # Every vertex u links its larger neighbours to the smallest of u and its neighbours.
    m = e.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return _undirected(e.where(F.col("b") > F.col("a")).join(m, "a")
                        .select(F.col("b").alias("a"), F.col("m").alias("b")), tasks)


def _small_star(e: DataFrame, tasks: int) -> DataFrame:
    # Every vertex u links itself and its smaller neighbours to the smallest of them.
    smaller = e.where(F.col("b") < F.col("a"))
    m = smaller.groupBy("a").agg(F.min("b").alias("m"))
    linked = smaller.join(m, "a").select(
        F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
                          F.struct(F.col("a").alias("a"), F.col("m").alias("b")))).alias("e"))
    return _undirected(linked.select("e.a", "e.b"), tasks)


def _is_star_forest(e: DataFrame) -> bool:
    """True when every component is a star around its smallest vertex.

    That holds exactly when each vertex having a smaller neighbour has no
    other neighbour: such vertices are leaves, and their neighbour, having
    no smaller neighbour itself, is the centre.
    """
    per_vertex = e.groupBy("a").agg(F.count(F.lit(1)).alias("degree"), F.min("b").alias("low"))
    return per_vertex.where((F.col("low") < F.col("a")) & (F.col("degree") > 1)).isEmpty()


def connected_components(vertices: DataFrame, edges: DataFrame,
                         max_rounds: int = 100) -> DataFrame:
    """Component of every vertex: ``(id, component)``, component = smallest id in it.

    ``vertices`` has a long column ``id``; ``edges`` has long columns ``a`` and
    ``b``.  Needs a checkpoint folder on the session (``spark.checkpoint.dir``).
    """
    e = _undirected(edges.select("a", "b")).checkpoint()
    tasks = e.count() // TASK_EDGES + 1  # the number of edges doesn't grow from round to round
    e = e.coalesce(tasks)
    for _ in range(max_rounds):
        if _is_star_forest(e):
            break
        e = _small_star(_large_star(e, tasks), tasks).checkpoint().coalesce(tasks)
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    labels = e.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("component"))
    return (vertices.select("id").distinct()
            .join(labels.withColumnRenamed("a", "id"), "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))
