"""The physical plans keep the properties the jobs are designed around."""

from __future__ import annotations

import contextlib
import io

from tests.conftest import data_dir
from tripclimate import jobs


def plan(df) -> str:
    """The physical plan as ``explain()`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_pipelines_have_no_python_or_nested_loops(spark):
    root = data_dir("sf0.001")
    for job in (jobs.temperature_direction, jobs.gold_arrival_table, jobs.audit_arrival_funnel,
                jobs.match_ports_any_key, jobs.orphan_ports, jobs.arrivals_with_temperatures):
        text = plan(job(spark, root))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


def test_lookups_are_broadcast_and_survivors_limited_before_the_shuffle(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(jobs.gold_arrival_table(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert text.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in text
    assert "WindowGroupLimit" in text


def test_arrival_scan_reads_only_needed_columns(spark):
    df = jobs.orphan_ports(spark, data_dir("sf0.001"))
    text = plan(df)
    scans = [line for line in text.splitlines() if "arrivals.parquet" in line or "ReadSchema" in line]
    arrival_schemas = [s for s in scans if "i94port" in s and "ReadSchema" in s]
    assert arrival_schemas and all("dtadfile" not in s for s in arrival_schemas)
