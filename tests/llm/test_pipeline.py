from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.builders import odd_documents


def test_documents_stay_when_no_language_is_given(spark):
    docs = odd_documents(spark).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 3, 3, 4, 5, 6, 8, 9]


def test_the_language_of_each_text_is_looked_up_once(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
