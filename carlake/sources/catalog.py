"""External catalog tables over stored Parquet files.

Registering a table declares it over existing files; dropping it removes
the registration only and keeps the files.  Column names and types come
from the files' own schema, so columns always bind by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def drop_table(spark: SparkSession, name: str) -> None:
    """Remove an external table's registration if present; its files stay.

    A managed table owns its files, and dropping it would delete them, so a
    managed table of that name is refused rather than dropped.
    """
    if not spark.catalog.tableExists(name):
        return
    kind = spark.catalog.getTable(name).tableType
    if kind == "MANAGED":
        raise ValueError(f"{name} is a managed table; dropping it would delete its data")
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")


def register_external_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Declare ``name`` as an external Parquet table over ``path``; return it.

    Any earlier external registration of the name is dropped first (keeping
    its files); a managed table of that name is left alone and the call
    fails.  Partitioned folders get their partitions recovered, so a table
    over a year-partitioned store is not empty.
    """
    drop_table(spark, name)
    spark.catalog.createTable(name, path=path, source="parquet")
    if _is_partitioned(spark, name):
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def _is_partitioned(spark: SparkSession, name: str) -> bool:
    return any(c.isPartition for c in spark.catalog.listColumns(name))


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))
