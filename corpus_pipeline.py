"""Turn raw documents into a training corpus.

``STAGES`` lists the steps in order; each takes ``(spark, docs, data_dir)`` and
returns a DataFrame.  ``run`` writes every step's rows as Parquet below the
shared checkpoint folder and reads them back for the next one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlake.llm import decontamination, language, mixing, near_duplicates, sharding
from carlake.plans.workspace import new_run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; fill in a missing ``lang``.

    The languages are learned from the documents that have a ``lang``.  Where none
    has, only texts without a letter are dropped, and ``lang`` stays null.
    """
    filters = language.learn_filters(docs.select("text", "lang"))
    found = language.identify(docs, filters)
    if not set(filters.languages) - {language.UNKNOWN}:
        return found.where(language.has_letters(F.col("doc.text"))).select("doc.*")
    known = found.where(F.col("lang_pred") != language.UNKNOWN)
    return known.withColumn("doc", F.col("doc").withField("lang", F.coalesce("doc.lang", "lang_pred"))).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin the documents of each source to its target weight."""
    return mixing.mix_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deal the documents into shards that all hold the same mixture."""
    return sharding.shard_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("identify_language", keep_known_languages),
    ("drop_near_duplicates", drop_near_duplicates),
    ("decontaminate", decontaminate),
    ("mix_sources", mix_sources),
    ("shard", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all steps to the ``documents`` table and return the sharded corpus."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, step in STAGES:
        path = new_run_dir(spark, f"corpus-{name}")
        step(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
