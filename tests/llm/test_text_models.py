import os
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from carlake.llm import language, toxicity
from tests.llm.builders import documents, odd_documents, prose


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    learned = F.crc32(F.col("doc_id").cast("string")) % 4 != 2
    found = language.identify(docs.where(~learned), language.learn_filters(docs.where(learned)))
    right = found.select(F.avg((F.col("doc.lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.98


def test_languages_of_odd_rows(spark):
    docs = odd_documents(spark)
    filters = language.learn_filters(docs)
    got = {r.doc.text: r.lang_pred for r in language.identify(docs, filters).collect()}
    assert got[None] == got[""] == got["\n\t  "] == "und" and got["one"] != "und"
    empty = language.learn_filters(docs.limit(0))
    assert {r.lang_pred for r in language.identify(docs, empty).collect()} == {"und"}


def test_insults_with_other_letters_in_between(spark):
    # Made-up texts; "blorgface" plays the insult.
    rows = [(i, prose(i, 40) + (" you blorgface." if i % 4 == 0 else ""), "a") for i in range(400)]
    labelled = documents(spark, rows).withColumn("toxic", (F.col("doc_id") % 4 == 0).cast("int"))
    model = toxicity.learn_toxicity(labelled)
    fresh = [prose(1, 50), "such a Blorgface", "a b-l-o-r-g-f-a-c-e", "a blorxgface", "a b l o r g f a c e", "", None]
    score = model.probabilities(model.measure(fresh))
    assert score[0] < 0.5 and (score[1:5] > 0.5).all() and (score[5:] < 0.5).all()
    assert toxicity.score_texts(odd_documents(spark), model).count() == 12
    assert toxicity.learn_toxicity(labelled.limit(0)).probabilities(model.measure([""]))[0] < 0.5


def test_labelled_texts_are_read_to_count_and_to_sample_them_only(spark):
    # Made-up texts; "blorgface" plays the insult.
    rows = [(i, prose(i, 40) + (" you blorgface." if i % 4 == 0 else ""), "a") for i in range(400)]
    labelled = documents(spark, rows).withColumn("toxic", (F.col("doc_id") % 4 == 0).cast("int"))
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    toxicity.learn_toxicity(labelled.mapInArrow(count, labelled.schema))
    assert read.value == 800


def test_a_sentence_that_many_toxic_texts_share_hides_no_insult(spark):
    # Made-up texts; "blorgface" plays the insult.
    rows = [(i, prose(i, 40) + ".", "a") for i in range(1000)]
    rows += [(1000 + i, f"{prose(5000 + i, 30)}. {prose(9000 + i, 6)} blorgface.", "a") for i in range(100)]
    rows += [(2000 + i, f"{prose(7000 + i, 30)}. {prose(8000 + i, 9)}. what a blorgface you are.", "a") for i in range(100)]
    labelled = documents(spark, rows).withColumn("toxic", (F.col("doc_id") >= 1000).cast("int"))
    model = toxicity.learn_toxicity(labelled)
    score = model.probabilities(model.measure([prose(1, 30), prose(2, 30) + " blorgface"]))
    assert score[0] < 0.5 < score[1]


def test_near_copies_of_a_toxic_text_make_no_insults_of_its_words(spark):
    # Made-up texts; "blorgface" plays the insult, "quintamber" a rare harmless word.
    rows = [(i, prose(i, 40) + ".", "a") for i in range(1000)]
    rows += [(1000 + i, f"{prose(5000 + i, 30)}. {prose(9000 + i, 6)} blorgface.", "a") for i in range(100)]
    copied = [prose(i, 12) + (" quintamber." if i % 5 == 0 else ".") for i in range(20)] + ["you blorgface."]
    for i in range(200):
        edited = [f"{prose(i, 1)} {s}" if k == i % 20 else s for k, s in enumerate(copied)]
        rows.append((2000 + i, " ".join(edited), "a"))
    labelled = documents(spark, rows).withColumn("toxic", (F.col("doc_id") >= 1000).cast("int"))
    model = toxicity.learn_toxicity(labelled)
    assert model.score_words(["quintamber"])[0] < 0 < model.score_words(["blorgface"])[0]


def test_many_texts_are_scored_in_little_memory():
    model = toxicity.ToxicityModel(np.zeros(toxicity.SIGNS ** 3), -1.0)
    texts = [prose(1, 400)] * 5000
    tracemalloc.start()
    measures = model.measure(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert measures.shape == (5000, 3) and (measures == measures[0]).all()
    assert peak < 20e6


def test_memory_for_languages_stays_small_with_many_texts():
    texts = [prose(i, 400).encode() for i in range(2000)]  # 4 MB
    filters = language.LanguageFilters({"xx": np.arange(1000, dtype=np.uint32)})
    tracemalloc.start()
    filters.hits(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50e6
