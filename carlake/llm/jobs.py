"""Runs of the operators over the stored tables, one function of ``(spark, data_dir)`` each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carlake.llm import (chat_format, decontamination, infilling, language, lexical_search, licenses, mixing, near_duplicates,
                         page_text, repeated_text, sharding, syncmers, toxicity)
from carlake.plans.workspace import new_run_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes, repeats counted."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mixing.plan_mix(docs).select(
        "doc.doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("times")).alias("taken"), "times")


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited form, and how alike they are."""
    found = syncmers.edited_fingerprints(_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        syncmers.fingerprint(F.col("found")).alias("fingerprint"),
        syncmers.fingerprint(F.col("edited_found")).alias("edited_fingerprint"),
        syncmers.likeness(F.col("found"), F.col("edited_found")).alias("near_edited"),
        syncmers.likeness(F.col("found"), F.col("next_found")).alias("near_next"))


def shard_by_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document in sixteen shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, data_dir, "documents")
    # The texts themselves stay behind: their checksum stands in for them.
    sized = docs.select("doc_id", "source", F.crc32(text).alias("text"),
                        (F.octet_length(text) + 1).cast("long").alias("size"))
    return sharding.interleave(sized.withColumn("text", F.col("text").cast("string"))).select(
        "doc.doc_id", "doc.size", F.col("doc.text").cast("long").alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def _remainder(n: int) -> Column:
    """Splits documents for learning and holding out, by the checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them."""
    docs = _table(spark, data_dir, "documents")
    filters = language.learn_filters(docs.where(_remainder(4) != 2).select("text", "lang"))
    return language.identify(docs.select("doc_id", "text"), filters).select(
        "doc.doc_id", "lang_pred", "score", "known").withColumn(
        "held_out", _remainder(4) == 2).select("doc_id", "held_out", "lang_pred", "score", "known")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").where(_remainder(5) != 0).select("doc_id", "toxic")
    model = toxicity.learn_toxicity(docs.join(labels, "doc_id"))
    return toxicity.score_texts(docs, model).select("doc.doc_id", "score", "worst", "insults").select(
        "doc_id", (_remainder(5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "worst", "insults")


def find_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its edit distance and place."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_items(docs, _table(spark, data_dir, "benchmark"))
    return found.select("doc.doc_id", F.explode("hits").alias("hit")).select("doc_id", "hit.*")


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_text(_table(spark, data_dir, "pages")).select(
        "page.page_id", "page.url", F.col("main").alias("text"), F.length("main").cast("long").alias("n_chars"))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices of every document."""
    found = licenses.scan_licenses(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc.doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"), F.array_max("places").cast("long").alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document, by shingles of four words."""
    groups = near_duplicates.group_documents(_table(spark, data_dir, "documents").select("doc_id", "text"), words=4)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without stretches of 400 bytes that repeat anywhere."""
    found = repeated_text.remove_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("runs", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return found.select("doc.doc_id", "n_bytes", removed.alias("n_removed"),
                        F.size("runs").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is rewritten for filling in the middle, and checksums of both directions."""
    found = infilling.fill_in_middle(_table(spark, data_dir, "documents").select("doc_id", "text"))
    restored = infilling.restore(F.col("output"), F.col("form"))
    return found.select("doc.doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def search_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    path = new_run_dir(spark, "search-index")
    lexical_search.build_index(_table(spark, data_dir, "documents")).write.parquet(path)
    return lexical_search.search(spark.read.parquet(path), _table(spark, data_dir, "benchmark"))


def format_conversations(records: DataFrame) -> DataFrame:
    """Format chat records and sum up each conversation as it reads from the result.

    ``records`` has the JSON text ``record``, the ``conv_id`` it belongs to and its place there, ``turn``.
    """
    turns = chat_format.to_turns(records).where("position IS NOT NULL").select(
        "source.conv_id", "source.turn", "position", chat_format.format_turns(F.col("role"), F.col("text")).alias("formatted"))
    return chat_format.summarize(turns)
