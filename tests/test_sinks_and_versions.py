"""Round trips through every sink, load-hour semantics and versioned tables."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tripclimate import jobs
from tripclimate.plans import gold, maintenance, staging
from tripclimate.schemas import GOLD_ARRIVAL_COLUMNS, GOLD_TEMPERATURE_COLUMNS
from tripclimate.sources.sinks import register_tables, sink_load_partition

T0 = dt.datetime(2024, 1, 1, 10, 30)
T1 = dt.datetime(2024, 1, 1, 11, 5)


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, repr(x)) for x in t))


def test_load_hour_append_and_overwrite(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    path = f"{scratch}/t"
    sink_load_partition(df, path, T0, "append")
    sink_load_partition(df, path, T0, "append")
    sink_load_partition(df, path, T1, "append")
    read = spark.read.parquet(path)
    assert read.where("load_hour = 10").count() == 4
    sink_load_partition(df, path, T0, "overwrite")
    read = spark.read.parquet(path)
    assert read.where("load_hour = 10").count() == 2
    assert read.where("load_hour = 11").count() == 2
    assert sorted(os.listdir(f"{path}/load_year=2024/load_month=01/load_day=01")) == ["load_hour=10", "load_hour=11"]
    with pytest.raises(ValueError):
        sink_load_partition(df, path, T0, "ignore")


def test_gold_load_writes_data_and_logs_with_one_file_id(spark, scratch):
    root = data_dir("sf0.001")
    loaded = jobs.gold_arrivals(spark, root, scratch, T0)
    assert loaded.columns == GOLD_ARRIVAL_COLUMNS
    assert sorted_rows(loaded) == sorted_rows(jobs.gold_arrival_table(spark, root))
    paths = gold.lake_paths(scratch, gold.ARRIVALS_DATASET)
    files = spark.read.parquet(paths["files"])
    loads = spark.read.parquet(paths["loads"])
    assert loaded.select("file_id").distinct().join(files, "file_id", "left_anti").count() == 0
    assert loads.select("file_id").distinct().count() == files.count()
    assert set(r.reason for r in loads.collect()) == {"initial"}
    again = jobs.gold_arrivals(spark, root, scratch, T1)
    assert sorted(r.file_id for r in again.select("file_id").distinct().collect()) == \
        sorted(r.file_id for r in loaded.select("file_id").distinct().collect())
    assert spark.read.parquet(paths["loads"]).count() == 2 * files.count()


def test_gold_temperatures_load(spark, scratch):
    loaded = jobs.gold_temperatures(spark, data_dir("sf0.001"), scratch, T0)
    assert loaded.columns == GOLD_TEMPERATURE_COLUMNS
    assert loaded.count() == jobs.gold_temperature_table(spark, data_dir("sf0.001")).count()


def test_staged_csv_tree_round_trip(spark, scratch):
    root = data_dir("odd")
    staged = jobs.staged_arrivals(spark, root).where(F.col("month") == 3)
    staging.write_staged_arrivals(staged, f"{scratch}/a")
    back = staging.scan_staged_arrivals(spark, f"{scratch}/a").select(*staged.columns)
    assert sorted_rows(back) == sorted_rows(staged)
    assert any(d.startswith("year=") for d in os.listdir(f"{scratch}/a"))
    pruned = staging.scan_staged_arrivals(spark, f"{scratch}/a", F.col("i94port") == "QNY")
    assert pruned.count() == staged.where(F.col("i94port") == "QNY").count()


def test_staged_temperatures_round_trip_keeps_padded_names(spark, scratch):
    staged = jobs.staged_temperatures(spark, data_dir("odd"))
    staging.write_staged_temperatures(staged, f"{scratch}/t")
    back = staging.scan_staged_temperatures(spark, f"{scratch}/t").select(*staged.columns)
    assert sorted_rows(back) == sorted_rows(staged)


def test_versions_publish_after_write(spark, scratch):
    root = f"{scratch}/v"
    assert maintenance.current_version(spark, root) is None
    a = spark.createDataFrame([(1, "x"), (2, "y")], "k int, v string")
    b = spark.createDataFrame([(2, "z"), (3, "w")], "k int, v string")
    maintenance.write_version(a, root)
    merged = maintenance.upsert_versioned(spark, root, b, "k")
    assert sorted_rows(merged) == [(1, "x"), (2, "z"), (3, "w")]
    again = maintenance.upsert_versioned(spark, root, b, "k")
    assert sorted_rows(again) == sorted_rows(merged)
    assert spark.read.parquet(f"{root}/versions").count() == 3


def test_an_empty_export_to_a_new_target_has_no_rows(spark, scratch, monkeypatch):
    nothing = jobs.extract_window(spark, data_dir("odd")).where(F.lit(False))
    monkeypatch.setattr(jobs, "extract_window", lambda *_: nothing)
    got = jobs.export_records(spark, data_dir("odd"), f"{scratch}/new")
    assert got.schema == nothing.schema and got.count() == 0 and not os.path.exists(f"{scratch}/new")


def test_registering_never_drops_a_managed_table(spark, scratch):
    name = "kept_" + os.path.basename(scratch).replace("-", "_").lower()
    spark.range(3).write.saveAsTable(name)
    spark.range(1).write.parquet(f"{scratch}/t")
    with pytest.raises(ValueError):
        register_tables(spark, {name: f"{scratch}/t"})
    assert spark.table(name).count() == 3


def test_file_paths_are_relative_to_folders_with_spaces(spark, scratch):
    from tripclimate.functions.columns import relative_path
    root = f"{scratch}/a b+c"
    spark.range(1).write.parquet(f"{root}/d e/t.parquet")
    file = spark.read.parquet(f"{root}/d e/t.parquet").select(relative_path("_metadata.file_path", root)).first()[0]
    assert file.startswith("d e/t.parquet/part-")


def test_the_logs_are_written(spark, scratch):
    root = data_dir("sf0.001")
    first = jobs.arrival_load_log(spark, root, T0, lake_root=scratch)
    n = first.count()
    assert n == jobs.arrival_file_log(spark, root).count() > 0
    assert jobs.arrival_load_log(spark, root, T1, "reload", scratch).count() == n
    loads = spark.read.parquet(gold.lake_paths(scratch, gold.ARRIVALS_DATASET)["loads"])
    assert {(r.reason, r["count"]) for r in loads.groupBy("reason").count().collect()} == {("initial", n), ("reload", n)}


def test_register_tables_lists_partitions(spark, scratch):
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    sink_load_partition(df, f"{scratch}/t", T0)
    sink_load_partition(df, f"{scratch}/t", T1)
    register_tables(spark, {"lake_t": f"{scratch}/t", "view_t": df})
    assert spark.sql("SELECT count(*) AS n FROM lake_t WHERE load_hour = 11").first().n == 1
    assert spark.sql("SELECT count(*) AS n FROM view_t").first().n == 1


def test_publish_lookups_writes_all_three(spark, scratch):
    root = data_dir("sf0.001")
    summary = {r.lookup: r.rows for r in jobs.publish_lookups(spark, root, scratch).collect()}
    assert summary == {"airport_codes": jobs.airport_table(spark, root).count(),
                       "country_codes": jobs.country_table(spark, root).count(),
                       "sas_countries": jobs.origin_table(spark, root).count()}
    from tripclimate.sources.scans import scan_lookup
    assert scan_lookup(spark, scratch, "airport_codes").count() == summary["airport_codes"]


def test_lake_tables_are_queryable_by_name(spark, scratch):
    root = data_dir("sf0.001")
    counts = {r.table_name: r.rows for r in jobs.register_lake_tables(spark, root, scratch, T0).collect()}
    assert counts["arrival_gold"] == jobs.gold_arrival_table(spark, root).count()
    assert counts["arrival_loads"] == counts["arrival_files"]
    routes = spark.sql("WITH g AS (SELECT * FROM arrival_gold WHERE load_hour = 10) "
                       "SELECT count(DISTINCT origin_country_name) AS n FROM g").first().n
    assert routes > 0


def test_unfinished_load_hours_are_not_read(spark, scratch):
    root = data_dir("sf0.001")
    loaded = jobs.gold_arrivals(spark, root, scratch, T0)
    # A load that wrote its data but stopped before its load log.
    partial = jobs.gold_arrival_table(spark, root).withColumn("load_id", F.lit("unfinished"))
    sink_load_partition(partial, gold.lake_paths(scratch, gold.ARRIVALS_DATASET)["data"], T1)
    committed = gold.read_committed(spark, scratch, gold.ARRIVALS_DATASET)
    assert committed.count() == loaded.count()
    assert spark.read.parquet(gold.lake_paths(scratch, gold.ARRIVALS_DATASET)["data"]).count() == 2 * loaded.count()


def test_empty_and_missing_texts_survive_as_folder_names(spark, scratch):
    from tripclimate.sources.scans import scan_partitioned
    from tripclimate.sources.sinks import sink_partitioned_csv

    rows = [(1, ""), (2, None), (3, "~"), (4, "~~"), (5, "a b=/%"), (6, " "), (7, "~x")]
    df = spark.createDataFrame(rows, "id int, port string")
    sink_partitioned_csv(df, scratch, ["port"])
    back = scan_partitioned(spark, scratch, df.schema, by=["port"])
    assert sorted(map(tuple, back.collect())) == rows
    assert [r.id for r in back.where("port = ''").collect()] == [1]
