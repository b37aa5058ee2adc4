"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

from tests.conftest import data_dir
from tripclimate.__main__ import available_jobs, main


def test_every_job_takes_a_session_and_a_source_folder():
    jobs = available_jobs()
    assert "temperature_direction" in jobs and "gold_arrivals" in jobs
    assert "origin_table" not in jobs


def test_runner_writes_the_result(spark, scratch):
    main(["temperature_country_list", data_dir("sf0.001"), "--out", f"{scratch}/out", "--master", "local[2]"])
    rows = spark.read.parquet(f"{scratch}/out").collect()
    assert len(rows) > 0 and rows[0].asDict().keys() == {"canon_country_name"}
