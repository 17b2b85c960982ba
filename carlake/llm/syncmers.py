"""Document fingerprints from closed syncmers over words.

Every run of five words is a candidate.  It becomes an anchor if the smallest
word hash in it stands at one of its ends.  That depends on the run alone, not
on its surroundings, so equal passages give equal anchors wherever they stand,
and at least one of any four neighbouring runs is chosen.  A text's
fingerprint lists its anchors in text order, whole texts of any length.

Words are runs without white space, cut every twelve characters.  In scripts that put
no blanks between words, each character stands for itself, so that a change never
shifts what follows.  Markers before and after the text let
short texts share some anchors instead of all or none.  Null and blank texts
have an empty fingerprint, and two empty fingerprints are alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carlake.plans.workspace import shared_dir

#: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{3007}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
PIECE = rf"[^\x20\x09-\x0D{_UNSPACED}]{{1,12}}|[{_UNSPACED}]"
RUN = 5


def anchors(text: Column) -> Column:
    """The text's anchors as an array of integers, in text order."""
    words = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PIECE), F.lit(0)),
                        lambda w: F.xxhash64(w))
    edge = [F.lit(i).cast("long") for i in range(1, RUN)]
    padded = F.when(F.size(words) > 0, F.concat(F.array(*edge), words, F.array(*edge)))

    def chosen(h: Column) -> Column:
        def anchor(i: Column) -> Column:
            run = [F.get(h, i + j) for j in range(RUN)]
            at_end = F.least(run[0], run[-1]) <= F.least(*run[1:-1])
            return F.when(at_end, F.hash(*run))
        return F.array_compact(F.transform(F.sequence(F.lit(0), F.size(h) - RUN), anchor))

    # A one-element array binds the hashes to a name, so that they are computed once.
    found = F.get(F.transform(F.array(padded), lambda h: F.when(h.isNotNull(), chosen(h))), F.lit(0))
    return F.coalesce(found, F.array().cast("array<int>"))


def fingerprint(found: Column) -> Column:
    """The anchors as text, a number each."""
    return F.array_join(found.cast("array<string>"), " ")


def likeness(a: Column, b: Column) -> Column:
    """Shared anchors by all anchors of both (0 to 1)."""
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(
        F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b)))


def receivers(docs: DataFrame) -> DataFrame:
    """For each id the next higher one (for the highest: the lowest) and its text's length.

    Ids are placed by range once, in a checkpoint, so that only one row per
    partition has to be looked at to connect neighbouring partitions.
    """
    shared_dir(docs.sparkSession)
    placed = (docs.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("n"))
              .where(F.col("doc_id").isNotNull())
              .repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()).checkpoint())
    row = F.struct("doc_id", "n")
    order = Window.orderBy("part")
    borders = placed.groupBy("part").agg(F.min(row).alias("low")).select(
        "part", F.coalesce(F.lead("low").over(order), F.first("low").over(order)).alias("beyond"))
    inside = F.lead(row).over(Window.partitionBy("part").orderBy("doc_id", "n"))
    return (placed.withColumn("to", inside).join(F.broadcast(borders), "part")
            .withColumn("to", F.coalesce("to", "beyond"))
            .select("doc_id", F.col("to.doc_id").alias("to"), F.col("to.n").alias("to_n")))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited form of it that ends like the next document begins.

    The second half of each text is replaced by as many first characters of
    the next document in descending id order (after the last: the first).  The
    result has ``doc_id``, ``n_chars``, ``edited`` (the text), ``found``,
    ``edited_found`` and ``next_found`` (anchors of the text, the edited text and
    the next document).  Documents without an id have no next one.  Where an id
    repeats, its rows pair with each row of the next id.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Both joins below read the texts from one shuffle by id, as their conditions,
    # which let nulls pass, are the same.  Only the borrowed halves travel again.
    to = receivers(docs).withColumnRenamed("doc_id", "of")
    lent = (texts.join(to, F.col("doc_id").eqNullSafe(F.col("of")))
            .select(F.col("to").alias("borrower"), F.expr("left(text, to_n div 2)").alias("piece"),
                    anchors(F.col("text")).alias("next_found")))
    both = (texts.join(lent, F.col("doc_id").eqNullSafe(F.col("borrower")), "left").withColumn("n_chars", F.length("text").cast("long"))
            .withColumn("edited", F.expr(
                "left(text, int(n_chars - n_chars div 2)) || coalesce(left(piece, int(n_chars div 2)), '')")))
    return both.select("doc_id", "n_chars", "edited", anchors(F.col("text")).alias("found"),
                       anchors(F.col("edited")).alias("edited_found"),
                       F.coalesce("next_found", F.array().cast("array<int>")).alias("next_found"))
