"""File streams give the batch results, across restarts and replays."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.test_sinks_and_versions import sorted_rows
from tripclimate import jobs
from tripclimate.plans import analytics, gold, maintenance
from tripclimate.sources.scans import scan_table
from tripclimate.streaming import ingest
from tripclimate.streaming.sources import file_stream

ROOT = "sf0.001"


def deliver(spark, landing, wave):
    """Write the arrival files of one wave (2016, then 2017) into ``landing``."""
    rows = scan_table(spark, data_dir(ROOT), "arrivals")
    first = F.col("source_file").contains("/2016/")
    rows = rows.where(first if wave == 1 else ~first)
    (rows.withColumn("delivery", F.regexp_replace("source_file", "[^A-Za-z0-9_.-]", "_"))
     .write.mode("append").partitionBy("delivery").parquet(landing))


def run_loader(spark, landing, lake, checkpoint, route_counts=False):
    root = data_dir(ROOT)
    loader = ingest.ArrivalLoader(jobs.origin_table(spark, root), jobs.airport_table(spark, root), lake,
                                  route_counts=route_counts)
    stream = file_stream(spark, landing, "arrivals", max_files_per_trigger=5)
    ingest.run_batches(stream, loader, checkpoint).awaitTermination()


def test_incremental_gold_equals_batch_gold_across_a_restart(spark, scratch):
    landing, lake, ckpt = f"{scratch}/landing", f"{scratch}/lake", f"{scratch}/ckpt"
    deliver(spark, landing, 1)
    run_loader(spark, landing, lake, ckpt, route_counts=True)
    deliver(spark, landing, 2)
    run_loader(spark, landing, lake, ckpt, route_counts=True)
    batch_gold = jobs.gold_arrival_table(spark, data_dir(ROOT))
    assert sorted_rows(ingest.arrival_gold(spark, lake)) == sorted_rows(batch_gold)
    routes = analytics.route_months(batch_gold)
    got = ingest.route_volume(spark, lake).select(*routes.columns)
    assert sorted_rows(got) == sorted_rows(routes)
    # A rerun with nothing new changes nothing.
    run_loader(spark, landing, lake, ckpt, route_counts=True)
    assert ingest.arrival_gold(spark, lake).count() == batch_gold.count()
    files = spark.read.parquet(f"{lake}/immigration/controls/files")
    assert files.select("input_file").distinct().count() == files.count()


def test_replayed_batch_is_idempotent(spark, scratch):
    root = data_dir(ROOT)
    loader = ingest.ArrivalLoader(jobs.origin_table(spark, root), jobs.airport_table(spark, root),
                                  f"{scratch}/lake", route_counts=True)
    batch = scan_table(spark, root, "arrivals")
    loader(batch, 0)
    loader(batch, 0)
    gold = jobs.gold_arrival_table(spark, root)
    assert ingest.arrival_gold(spark, f"{scratch}/lake").count() == gold.count()
    assert ingest.route_volume(spark, f"{scratch}/lake").agg(F.sum("arrivals")).first()[0] == gold.count()


def test_running_means_survive_a_restart(spark, scratch):
    temps = scan_table(spark, data_dir(ROOT), "land_temperatures")
    early = F.col("dt") < "2005"
    landing = f"{scratch}/landing"
    for wave, cond in ((1, early), (2, ~early | F.col("dt").isNull())):
        temps.where(cond).write.mode("append").parquet(f"{landing}/wave={wave}")
        stream = file_stream(spark, landing, "land_temperatures", stamp_file=True, max_files_per_trigger=1)
        ingest.publish_aggregate(ingest.running_country_means(stream), f"{scratch}/out",
                                 f"{scratch}/ckpt").awaitTermination()
    got = maintenance.read_current(spark, f"{scratch}/out")
    want = jobs.country_month_temperature(spark, data_dir(ROOT))
    cols = ["canon_country_name", "year", "month", "readings"]
    assert sorted_rows(got.select(*cols)) == sorted_rows(want.select(*cols))


def test_staged_tree_streams_into_the_same_gold(spark, scratch):
    from tripclimate.plans import staging
    from tripclimate.streaming import jobs as streams
    root = data_dir(ROOT)
    staged = jobs.staged_arrivals(spark, root)
    staging.write_staged_arrivals(staged.where(F.col("year") == 2016), f"{scratch}/staged")
    streams.ingest_staged_arrivals(spark, f"{scratch}/staged", root, f"{scratch}/lake", f"{scratch}/ckpt",
                                   files_per_batch=500).awaitTermination()
    first = ingest.arrival_gold(spark, f"{scratch}/lake").count()
    staging.sink_partitioned_csv(staged.where(F.col("year") == 2017), f"{scratch}/staged",
                                 staging.ARRIVAL_STAGE_PARTITIONS, mode="append")
    streams.ingest_staged_arrivals(spark, f"{scratch}/staged", root, f"{scratch}/lake", f"{scratch}/ckpt",
                                   files_per_batch=500).awaitTermination()
    got = ingest.arrival_gold(spark, f"{scratch}/lake")
    assert 0 < first < got.count()
    assert sorted_rows(got) == sorted_rows(jobs.gold_arrival_table(spark, root))


def assert_gold_and_routes(spark, lake):
    """The lake's gold rows and route counts are those of one batch over all arrivals."""
    want = jobs.gold_arrival_table(spark, data_dir(ROOT))
    assert sorted_rows(ingest.arrival_gold(spark, lake)) == sorted_rows(want)
    routes = analytics.route_months(want)
    assert sorted_rows(ingest.route_volume(spark, lake).select(*routes.columns)) == sorted_rows(routes)


def test_streams_new_checkpoints_and_batch_loads_share_a_lake(spark, scratch):
    lake = f"{scratch}/lake"
    for wave in (1, 2):  # two streams, each from batch 0
        deliver(spark, f"{scratch}/landing{wave}", wave)
        run_loader(spark, f"{scratch}/landing{wave}", lake, f"{scratch}/ckpt{wave}", route_counts=True)
    assert_gold_and_routes(spark, lake)
    run_loader(spark, f"{scratch}/landing1", lake, f"{scratch}/new", route_counts=True)
    assert_gold_and_routes(spark, lake)
    assert jobs.gold_arrivals(spark, data_dir(ROOT), lake).count() == ingest.arrival_gold(spark, lake).count()
    assert_gold_and_routes(spark, lake)


def test_repeated_and_retried_loads_within_an_hour(spark, scratch, monkeypatch):
    root, hour = data_dir(ROOT), dt.datetime(2024, 1, 1, 10)

    def stop(*args, **options):
        raise RuntimeError("stopped before the load log")

    with monkeypatch.context() as patch:
        patch.setattr(gold, "write_load_log", stop)
        with pytest.raises(RuntimeError):
            jobs.gold_arrivals(spark, root, scratch, hour)
    n = jobs.gold_arrival_table(spark, root).count()
    for _ in range(2):
        assert jobs.gold_arrivals(spark, root, scratch, hour).count() == n
        assert_gold_and_routes(spark, scratch)
    temperatures = jobs.gold_temperature_table(spark, root)
    for mode in ("append", "append", "overwrite"):
        jobs.gold_temperatures(spark, root, scratch, hour, mode)
        assert ingest.temperature_gold(spark, scratch).count() == temperatures.count()


def test_an_empty_batch_is_loaded(spark, scratch):
    root = data_dir(ROOT)
    loader = ingest.ArrivalLoader(jobs.origin_table(spark, root), jobs.airport_table(spark, root), scratch,
                                  route_counts=True)
    arrivals = scan_table(spark, root, "arrivals")
    loader(arrivals.limit(0), 0)
    assert ingest.arrival_gold(spark, scratch).count() == ingest.route_volume(spark, scratch).count() == 0
    loader(arrivals, 1)
    assert_gold_and_routes(spark, scratch)


def test_a_running_aggregate_has_no_more_parts_than_cores(spark, scratch):
    spark.range(100).write.parquet(f"{scratch}/landing")
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        counts = spark.readStream.schema("id long").parquet(f"{scratch}/landing").groupBy((F.col("id") % 60).alias("k")).count()
        ingest.publish_aggregate(counts, f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    result = maintenance.read_current(spark, f"{scratch}/out")
    assert result.count() == 60 and len(result.inputFiles()) <= spark.sparkContext.defaultParallelism
