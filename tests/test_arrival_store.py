"""One gold table of arrivals under loads, reloads, upserts, withdrawals and compaction."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tripclimate import jobs
from tripclimate.operators.tables import keep_first, save_table
from tripclimate.plans import arrival_store, gold, reports
from tripclimate.streaming import ingest

DAY = dt.datetime(2024, 1, 2, 6)


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture(scope="module")
def tables(spark):
    root = data_dir("sf0.001")
    staged = save_table(jobs.staged_arrivals(spark, root), "staged")
    return staged, save_table(jobs.origin_table(spark, root), "origins"), save_table(jobs.airport_table(spark, root), "airports")


def half(staged, second):
    return staged.where(F.col("input_file").contains("/2017/") == second)


def files(spark, lake):
    return {r.file for r in arrival_store.file_index(spark, lake).collect()}


def test_compaction_follows_loads_and_leaves_other_files_alone(spark, tables, scratch):
    staged, *scope = tables
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        gold.load_gold_arrivals(spark, half(staged, False), *scope, scratch, DAY)
        first = arrival_store.compact(spark, scratch)
        assert rows(first) == rows(gold.gold_arrivals(half(staged, False), *scope))
        before = files(spark, scratch)
        gold.load_gold_arrivals(spark, half(staged, True), *scope, scratch, DAY)
        want = rows(gold.gold_arrivals(staged, *scope))
        assert rows(arrival_store.arrival_gold(spark, scratch)) == want  # merged on read
        assert rows(arrival_store.compact(spark, scratch)) == want
        after = files(spark, scratch)
        assert after & before and after - before  # early ids are in files that no later load touched
        assert rows(arrival_store.compact(spark, scratch)) == want and files(spark, scratch) == after
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_stopped_compaction_changes_nothing(spark, tables, scratch, monkeypatch):
    staged, *scope = tables
    gold.load_gold_arrivals(spark, half(staged, False), *scope, scratch, DAY)
    arrival_store.compact(spark, scratch)
    gold.load_gold_arrivals(spark, half(staged, True), *scope, scratch, DAY)
    want, before = rows(arrival_store.arrival_gold(spark, scratch)), files(spark, scratch)

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(arrival_store.maintenance, "write_version", stop)
        arrival_store.compact(spark, scratch)
    assert files(spark, scratch) == before and rows(arrival_store.arrival_gold(spark, scratch)) == want


@pytest.mark.parametrize("hour", [dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 3)])
def test_upserts_replace_records_whatever_their_load_hour(spark, tables, scratch, hour):
    staged, *scope = tables
    gold.load_gold_arrivals(spark, staged, *scope, scratch, DAY)
    best = keep_first(gold.scoped_arrivals(staged, *scope), ["cicid"], gold.survivor_order())
    # a reload that the survivor rule alone would not prefer
    reload = best.where("cicid % 3 = 0").withColumn("input_file", F.lit("z/reload.csv")).withColumn("gender", F.lit("reload"))
    log = gold.file_log(reload, gold.ARRIVALS_DATASET)
    current = arrival_store.upsert(spark, scratch, reload, log, hour)
    once = rows(current)
    assert current.count() == best.count()
    assert current.where("gender = 'reload'").count() == reload.count()
    assert rows(arrival_store.upsert(spark, scratch, reload, log, hour)) == once
    assert ingest.route_volume(spark, scratch).agg(F.sum("arrivals")).first()[0] == best.count()


@pytest.mark.parametrize("compacted", [False, True])
def test_withdrawn_files_can_come_back(spark, tables, scratch, compacted):
    staged, *scope = tables
    faulty = F.col("input_file").contains("/2016/07/")
    # made up: a later file that repeats some of the records to be withdrawn
    staged = save_table(staged.unionByName(staged.where(faulty & F.expr("cicid % 2 = 0")).withColumn("input_file", F.lit("z/late.csv"))), "staged")
    gold.load_gold_arrivals(spark, staged, *scope, scratch, DAY)
    if compacted:
        arrival_store.compact(spark, scratch)
    changed = arrival_store.withdraw_files(spark, scratch, staged, *scope, faulty, DAY)
    assert changed.where("change = 'replaced'").count() and changed.where("change = 'removed'").count()
    want = rows(gold.gold_arrivals(staged.where(~faulty), *scope))
    assert rows(arrival_store.arrival_gold(spark, scratch)) == want
    assert arrival_store.withdraw_files(spark, scratch, staged, *scope, faulty, DAY).count() == 0
    assert rows(arrival_store.compact(spark, scratch)) == want
    gold.load_gold_arrivals(spark, staged.where(faulty), *scope, scratch, DAY)
    assert rows(arrival_store.arrival_gold(spark, scratch)) == rows(gold.gold_arrivals(staged, *scope))


def test_month_loaded_again_after_compaction(spark, tables, scratch):
    staged, *scope = tables
    april = staged.where("year = 2016 AND month = 4")
    gold.load_gold_arrivals(spark, staged.where("NOT (year = 2016 AND month = 4)"), *scope, scratch, DAY)
    gold.load_gold_arrivals(spark, april, *scope, scratch, DAY, source=f"{gold.MONTH_SOURCE}2016-04")
    arrival_store.compact(spark, scratch)
    fewer = april.where("cicid % 2 = 0")
    gold.load_gold_arrivals(spark, fewer, *scope, scratch, DAY, source=f"{gold.MONTH_SOURCE}2016-04")
    want = rows(gold.gold_arrivals(staged.where("NOT (year = 2016 AND month = 4) OR cicid % 2 = 0"), *scope))
    assert rows(arrival_store.arrival_gold(spark, scratch)) == want
    assert rows(arrival_store.compact(spark, scratch)) == want


def test_route_report_changes_only_where_gold_did(spark, tables, scratch):
    staged, *scope = tables
    jobs.gold_temperatures(spark, data_dir("sf0.001"), scratch)
    gold.load_gold_arrivals(spark, half(staged, False), *scope, scratch, DAY)
    first = reports.revise_routes(spark, scratch)
    assert first.where("arrivals_before IS NOT NULL").isEmpty()
    assert reports.revise_routes(spark, scratch).isEmpty()
    gold.load_gold_arrivals(spark, half(staged, True), *scope, scratch, DAY)
    changed = reports.revise_routes(spark, scratch)
    want = jobs.route_monthly_volume(spark, data_dir("sf0.001"))
    assert rows(reports.published_routes(spark, scratch)) == rows(want.select(*reports.published_routes(spark, scratch).columns))
    written = spark.read.parquet(f"{scratch}/reports/route_volume/months").groupBy("year", "month").count()
    assert written.where("count > 1").count() == changed.where("year = 2016").select("year", "month").distinct().count()
