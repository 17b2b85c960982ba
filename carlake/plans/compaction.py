"""Merge the small files that appended loads leave in a table partitioned by model year.

Years are compacted by the size of their files, all in one job.  The new files are first
written aside, in full, and noted in the table.  Only then do they replace the old ones.
Spark removes a partition's old files before it moves in the new ones, so a failure at
that moment can leave a year without rows.  The next compaction finds the note and brings
such years back from the files aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlake.operators.joins import broadcast_if_small
from carlake.plans.workspace import new_run_dir, remove_run_dir
from carlake.schema import CLEANED_COLUMNS, STORED_SCHEMA

FILE_BYTES = 128 << 20
#: Where the table notes a replacement under way; readers skip names with an underscore in front.
NOTE = "_compaction"


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path`` with its years as they are written: ``2019`` and ``2019.0`` are two."""
    return spark.read.schema(STORED_SCHEMA).parquet(path)


def file_counts(spark: SparkSession, path: str) -> DataFrame:
    """Per year: ``rows``, ``files`` that hold rows, and their ``bytes``."""
    files = read_stored(spark, path).select(
        "year", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes")).groupBy(
        "year", "file").agg(F.count(F.lit(1)).alias("rows"), F.max("bytes").alias("bytes"))
    return files.groupBy("year").agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"))


def _write(rows: DataFrame, years: DataFrame, path: str, mode: str) -> None:
    """Write the rows of ``years``, each in as many files as it is ``wanted`` to have, or fewer."""
    spread = F.pmod(F.xxhash64(*[c for c in CLEANED_COLUMNS if c != "description"]), F.col("wanted"))
    (rows.join(broadcast_if_small(years.select("year", "wanted")), "year").withColumn("part", spread)
     .repartition("year", "part").select(*CLEANED_COLUMNS)
     .write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(path))


def _note(spark: SparkSession, path: str, stage: str | None) -> None:
    spark.createDataFrame([(stage,)], "stage string").coalesce(1).write.mode("overwrite").json(f"{path}/{NOTE}")


def restore_lost_years(spark: SparkSession, path: str) -> None:
    """After a replacement that broke off, bring back years that lost their rows."""
    # The folder can't be read as JSON where nothing was ever noted, so it is looked for first.
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{NOTE}")
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return
    noted = spark.read.schema("stage string").json(f"{path}/{NOTE}").first()
    if noted is None or noted["stage"] is None:
        return
    now = file_counts(spark, path).select("year", F.col("rows").alias("now"))
    staged = file_counts(spark, noted["stage"]).join(now, "year", "left")
    lost = staged.where(F.coalesce("now", F.lit(0)) < F.col("rows")).withColumn("wanted", F.col("files"))
    _write(read_stored(spark, noted["stage"]), lost, path, "append")
    _note(spark, path, None)


def compact_table(spark: SparkSession, path: str, file_bytes: int = FILE_BYTES) -> None:
    """Give each year as few files of about ``file_bytes`` as its size asks for, without changing its rows.

    Years that have no more files than that are left alone, so a second run changes nothing.
    """
    restore_lost_years(spark, path)
    wanted = F.greatest(F.ceil(F.col("bytes") / file_bytes), F.lit(1))
    years = file_counts(spark, path).withColumn("wanted", wanted).where("files > wanted")
    plan = new_run_dir(spark, "compaction-plan")
    years.write.parquet(plan)
    years = spark.read.parquet(plan)
    if not years.isEmpty():
        stage = new_run_dir(spark, "compaction")
        _write(read_stored(spark, path), years, stage, "overwrite")
        _note(spark, path, stage)
        _write(read_stored(spark, stage), years, path, "overwrite")
        _note(spark, path, None)
        remove_run_dir(spark, stage)
    remove_run_dir(spark, plan)
