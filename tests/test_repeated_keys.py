"""Only rows whose key is repeated are ranked; results are those of ranking all rows."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.test_sinks_and_versions import sorted_rows
from tripclimate import jobs
from tripclimate.operators import tables
from tripclimate.plans import arrival_store, rejects
from tripclimate.sources.scans import scan_table
from tripclimate.sources.sinks import CSV_OPTIONS
from tripclimate.streaming import jobs as streams


@pytest.fixture()
def keyed(spark):
    return spark.createDataFrame([(1, "b"), (1, "a"), (2, "c"), (None, "e"), (None, "d"), (3, "f"), (3, "f")], "k long, v string")


def test_rows_are_split_by_whether_their_key_is_repeated(keyed):
    once, others = tables.split_repeated(keyed, "k")
    assert [tuple(r) for r in once.collect()] == [(2, "c")] and others.count() == 6
    once, others = tables.split_repeated(keyed, "k", most=1)
    assert once.count() == 0 and others.count() == 7


def test_first_rows_are_the_same_as_when_all_are_ranked(keyed):
    order = [F.col("v").asc_nulls_last()]
    assert sorted_rows(tables.keep_first_wide(keyed, "k", order)) == sorted_rows(tables.keep_first(keyed, ["k"], order))


def test_rejected_rows_of_arrivals_delivered_as_csv(spark, scratch):
    """Equal rows need no place in a Parquet file to be told apart."""
    root = data_dir("sf0.001")
    for name in ("sas_countries", "country_codes", "airport_codes"):
        scan_table(spark, root, name).write.parquet(f"{scratch}/{name}.parquet")
    some = scan_table(spark, root, "arrivals").where("cicid % 5 = 0")
    some.unionByName(some.where("cicid % 2 = 0")).coalesce(1).write.options(**CSV_OPTIONS).csv(f"{scratch}/arrivals.csv")
    rejected = jobs.rejected_arrivals(spark, scratch)
    kept = jobs.gold_arrival_table(spark, scratch).count()
    assert rejected.count() + kept == scan_table(spark, scratch, "arrivals").count()
    assert rejected.where(F.col("reason") == rejects.REPEATED).count() > 0


def test_ids_in_gold_before_and_after_compaction(spark, scratch):
    jobs.gold_arrivals(spark, data_dir("sf0.001"), scratch)
    jobs.gold_arrivals(spark, data_dir("sf0.001"), scratch)
    want = sorted_rows(arrival_store.arrival_gold(spark, scratch).select("cicid"))
    assert sorted_rows(arrival_store.record_ids(spark, scratch)) == want
    assert sorted_rows(arrival_store.compact(spark, scratch).select("cicid")) == want
    assert sorted_rows(arrival_store.record_ids(spark, scratch)) == want


def test_a_batch_of_files_adds_one_file_to_a_staged_folder(spark, scratch):
    rows = scan_table(spark, data_dir("sf0.001"), "arrivals").where("i94yr = 2016 AND i94mon = 4").limit(40)
    for part in range(3):
        rows.withColumn("i94port", F.lit("NYC")).coalesce(1).write.parquet(f"{scratch}/landing/part={part}")
    streams.stage_arrivals(spark, f"{scratch}/landing", f"{scratch}/staged", f"{scratch}/checkpoint").awaitTermination()
    assert len(glob.glob(f"{scratch}/staged/year=2016/month=4/i94port=NYC/*.csv")) == 1
    assert spark.read.options(**CSV_OPTIONS).csv(f"{scratch}/staged").count() == 3 * rows.count()
