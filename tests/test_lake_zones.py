"""Zones of one lake, each built from what the one before wrote."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tripclimate import jobs
from tripclimate.plans import arrival_store, gold, staging
from tripclimate.sources.scans import scan_table
from tripclimate.sources.sinks import CSV_OPTIONS


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.001")


def test_refresh_counts_every_table(spark, root, scratch):
    counts = {(r.zone, r.dataset): r.rows for r in jobs.refresh_lake(spark, root, scratch).collect()}
    assert len(counts) == 11
    assert counts["staged", "immigration"] == scan_table(spark, root, "arrivals").count()
    assert counts["gold", "immigration"] == jobs.gold_arrival_table(spark, root).count()
    assert counts["staged", "temperature"] == counts["gold", "temperature"] == jobs.staged_temperatures(spark, root).count()
    assert counts["file_log", "immigration"] == counts["load_log", "immigration"] > 1
    assert rows(arrival_store.arrival_gold(spark, scratch)) == rows(jobs.gold_arrival_table(spark, root))

    # a month loaded twice counts once, and recovering twice adds nothing the second time
    before = gold.read_committed(spark, scratch, gold.ARRIVALS_DATASET).count()
    month = jobs.load_arrivals_month(spark, root, scratch)
    again = jobs.load_arrivals_month(spark, root, scratch)
    assert rows(month) == rows(again)
    assert gold.read_committed(spark, scratch, gold.ARRIVALS_DATASET).count() == before + month.count()
    assert jobs.load_arrivals_month(spark, root, scratch, year=1999).count() == 0
    added = jobs.recover_orphan_arrivals(spark, root, scratch).count()
    assert arrival_store.arrival_gold(spark, scratch).count() == counts["gold", "immigration"] + added
    assert jobs.recover_orphan_arrivals(spark, root, scratch).count() == 0


def test_one_month_opens_only_its_folders(spark, root, scratch):
    staging.write_staged_arrivals(jobs.staged_arrivals(spark, root), scratch)
    files = staging.scan_staged_month(spark, scratch, 2016, 4).inputFiles()
    assert files and all("/year=2016/month=4/" in f for f in files)


def test_raw_tables_can_be_csv(spark, root, scratch):
    """CSV files can't tell an empty text from a missing one, so both count as missing here."""
    for name, sep in [("sas_countries", ","), ("country_codes", ","), ("airport_codes", ","), ("city_demographics", ";")]:
        scan_table(spark, root, name).write.options(**CSV_OPTIONS).option("sep", sep).csv(os.path.join(scratch, f"{name}.csv"))
    for job in (jobs.publish_origin_lookup, jobs.publish_airport_lookup, jobs.publish_city_demographics):
        assert rows(job(spark, scratch)) == rows(job(spark, root).replace("", None))


def test_incomplete_load_is_not_committed(spark, scratch, monkeypatch):
    data = spark.range(3).select(F.col("id").alias("cicid"), F.lit("a.csv").alias("input_file"))
    whole = gold.sink_load_partition
    monkeypatch.setattr(gold, "sink_load_partition", lambda df, *args: whole(df.where("cicid != 1"), *args))
    with pytest.raises(RuntimeError):
        gold.write_load(data, gold.file_log(data, "immigration"), scratch, "immigration", jobs._now())
    assert not os.path.exists(gold.lake_paths(scratch, "immigration")["loads"])
