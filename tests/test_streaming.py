"""Streaming jobs: files land in rounds, the job restarts between rounds, and the
final result equals the batch job over all rows."""

import os

import pytest
from pyspark.sql import functions as F

from carlake.operators import engines, models, quality
from carlake.operators.cleaning import clean_listings, conform_store
from carlake.plans.loads import merge_result
from carlake.sources.tables import read_cleaned, write_by_year
from carlake.streaming import csv_landing
from carlake.streaming import listings as streams
from tests.compare import normalized

ROUNDS = 3


def land_in_rounds(df, folder, rounds=ROUNDS):
    """Yield after writing each round of rows as new Parquet files into ``folder``."""
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(rounds))
    for i in range(rounds):
        df.where(bucket == i).repartition(2).write.mode("append").parquet(folder)
        yield i


def rows(df):
    return normalized([tuple(r) for r in df.collect()])


@pytest.fixture()
def raw(spark, sf01):
    return spark.read.parquet(f"{sf01}/car_listings.parquet")


@pytest.fixture()
def store(spark, sf01):
    return spark.read.parquet(f"{sf01}/listing_store.parquet")


def test_stream_clean_writes_each_key_once(spark, raw, scratch_dir):
    land, table, ck = (os.path.join(scratch_dir, p) for p in ("land", "table", "ck"))
    for _ in land_in_rounds(raw, land):
        q = streams.start_clean_listings(streams.file_stream(spark, land), table, ck)
        q.awaitTermination()
    out = read_cleaned(spark, table)
    batch = clean_listings(raw)
    assert out.count() == batch.count()
    assert out.groupBy("year", "vin").count().where("count > 1").count() == 0
    assert (out.select("year", "vin").exceptAll(batch.select("year", "vin")).count() == 0)


def test_stream_load_counts(spark, raw, scratch_dir):
    land = os.path.join(scratch_dir, "land")
    r, k, ck = (os.path.join(scratch_dir, p) for p in ("rows", "keys", "ck"))
    for _ in land_in_rounds(raw, land):
        for q in streams.start_load_counts(streams.file_stream(spark, land), r, k, ck):
            q.awaitTermination()
    got = streams.read_load_counts(spark, r, k)
    assert rows(got) == rows(quality.load_counts_by_year(raw).select(*got.columns))


def test_stream_reports(spark, store, scratch_dir):
    land = os.path.join(scratch_dir, "land")
    m, e = os.path.join(scratch_dir, "m"), os.path.join(scratch_dir, "e")
    for _ in land_in_rounds(store, land):
        src = streams.file_stream(spark, land)
        streams.start_model_stats(src, m, os.path.join(scratch_dir, "ckm")).awaitTermination()
        streams.start_engine_groups(src, e, os.path.join(scratch_dir, "cke")).awaitTermination()
    stats = spark.read.parquet(m)
    assert rows(stats) == rows(models.model_stats(store).select(*stats.columns))
    grid = spark.read.parquet(e)
    assert rows(grid) == rows(engines.engine_groups(store).select(*grid.columns))


def test_stream_merge_matches_batch_merge_keys(spark, raw, store, scratch_dir):
    land, table, ck = (os.path.join(scratch_dir, p) for p in ("land", "table", "ck"))
    target = conform_store(store)
    write_by_year(target, table)
    for _ in land_in_rounds(raw, land):
        streams.start_merge_listings(streams.file_stream(spark, land), table, ck) \
            .awaitTermination()
    got = read_cleaned(spark, table)
    expected = merge_result(target, clean_listings(raw))
    assert got.count() == expected.count()
    key = ["year", "vin"]
    assert rows(got.groupBy(key).count()) == rows(expected.groupBy(key).count())


def test_csv_landing_lands_each_file_once(spark, scratch_dir):
    drop = os.path.join(scratch_dir, "drop")
    landed, q, ck = (os.path.join(scratch_dir, p) for p in ("landed", "q", "ck"))
    header = "vin,year\n"
    for i in range(3):
        os.makedirs(os.path.join(drop, f"d{i}"))
        with open(os.path.join(drop, f"d{i}", "f.csv"), "w") as f:
            f.write(header + f"V{i},2018\nbad,row,extra\n")
        csv_landing.start_csv_landing(spark, drop, landed, q, ck, columns=["vin", "year"]) \
            .awaitTermination()
    csv_landing.start_csv_landing(spark, drop, landed, q, ck, columns=["vin", "year"]) \
        .awaitTermination()
    got = sorted((r.vin, r.source_file) for r in csv_landing.read_landed(spark, landed).collect())
    assert got == [("V0", "d0/f.csv"), ("V1", "d1/f.csv"), ("V2", "d2/f.csv")]
    assert spark.read.parquet(q).count() == 3


def test_late_files_arrive_whatever_their_age(spark, scratch_dir):
    folder, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")

    def run():
        stream = streams.file_stream(spark, folder, schema="n long")
        stream.writeStream.option("checkpointLocation", out + "-state").trigger(availableNow=True) \
            .format("parquet").start(out).awaitTermination()

    for n in range(3):
        spark.range(n, n + 1, numPartitions=1).toDF("n").write.mode("append").parquet(folder)
        if n == 2:
            seen = {r.n: r.f for r in spark.read.parquet(folder).select("n", F.input_file_name().alias("f")).collect()}
            late = seen[2].removeprefix("file://")
            age = os.path.getmtime(late) - 30 * 86400
            os.utime(late, (age, age))
        run()
    assert sorted(r.n for r in spark.read.parquet(out).collect()) == [0, 1, 2]
