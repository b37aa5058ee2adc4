"""Approximate summaries stay within their stated error of brute-force answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tripclimate import jobs
from tripclimate.plans import approx


def test_distinct_estimates_are_close_and_exact_when_small(spark):
    root = data_dir("odd")
    keys = ["i94port", "year", "month"]
    got = jobs.approx_distinct_records_by_port(spark, root)
    exact = jobs.staged_arrivals(spark, root).groupBy(*keys).agg(F.countDistinct("cicid").alias("exact"))
    both = got.join(exact, [got[k].eqNullSafe(exact[k]) for k in keys]).select("approx_records", "exact")
    assert both.count() == got.count() == exact.count()
    for r in both.collect():
        if r.exact < 100:
            assert r.approx_records == r.exact
        else:
            assert abs(r.approx_records - r.exact) <= 0.05 * r.exact


def test_distinct_estimate_on_a_large_group(spark):
    df = spark.range(0, 200_000).select((F.col("id") % 3).alias("k"), F.col("id").alias("v"))
    rows = approx.approx_distinct(df, ["k"], "v").collect()
    for r in rows:
        assert abs(r.approx_records - 66_667) <= 0.05 * 66_667


def test_quantile_ranks_within_one_percent(spark):
    root = data_dir("odd")
    got = {(r.canon_country_name, r.month): (r.p50, r.p90)
           for r in jobs.approx_temperature_quantiles(spark, root).collect()}
    values = {}
    for r in jobs.gold_temperature_table(spark, root).where(F.col("average_temp").isNotNull()).collect():
        values.setdefault((r.canon_country_name, r.month), []).append(r.average_temp)
    assert set(got) == set(values)
    for key, vs in values.items():
        vs.sort()
        n = len(vs)
        for q, est in zip((0.5, 0.9), got[key]):
            below = sum(v < est for v in vs)
            at_most = sum(v <= est for v in vs)
            target = q * n
            assert below - 0.01 * n - 1 <= target <= at_most + 0.01 * n + 1


def test_top_ports_are_the_exact_top_ten(spark):
    root = data_dir("odd")
    got = jobs.approx_top_ports(spark, root).collect()
    counts = (jobs.staged_arrivals(spark, root).where(F.col("i94port").isNotNull())
              .groupBy("i94port").count().orderBy(F.desc("count"), "i94port").limit(10).collect())
    assert [(r.i94port, r.approx_rows) for r in got] == [(r.i94port, r["count"]) for r in counts]
