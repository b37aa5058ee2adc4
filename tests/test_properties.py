"""Properties: survivors match a brute-force pick, and results do not depend on partitioning."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.conftest import data_dir
from tests.test_sinks_and_versions import sorted_rows
from tripclimate import jobs
from tripclimate.operators.tables import keep_first
from tripclimate.plans import gold, quality

rows_strategy = st.lists(
    st.tuples(st.integers(1, 6),                                   # cicid
              st.sampled_from(["AAA", "BBB", None]),               # port
              st.sampled_from(["Alpha", "beta", None]),            # arrival city
              st.sampled_from(["f1", "f2"]),                       # input file
              st.integers(1, 3)),                                  # another column
    min_size=1, max_size=25)


def brute_force_survivors(rows):
    """The survivor of each id by city, file, port (NULLs last), as (id, port, city, file)."""
    def key(r):
        return tuple((v is None, v if v is not None else "") for v in (r[2], r[3], r[1]))
    best = {}
    for r in rows:
        if r[0] not in best or key(r) < key(best[r[0]]):
            best[r[0]] = r
    return sorted((r[:4] for r in best.values()), key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_survivor_rule_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "cicid int, i94port string, arrival_city_name string, input_file string, i94res int")
    order = gold.survivor_order(["cicid", "i94port", "arrival_city_name", "input_file"])
    kept = keep_first(df, ["cicid"], order).select("cicid", "i94port", "arrival_city_name", "input_file")
    got = sorted((tuple(r) for r in kept.collect()), key=repr)
    assert got == brute_force_survivors(rows)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_group_sizes_and_survivors_agree_with_the_window(spark, rows):
    df = spark.createDataFrame(rows, "cicid int, i94port string, arrival_city_name string, input_file string, i94res int")
    out = quality.duplicate_survivors(df, "cicid", list(gold.SURVIVOR_ORDER),
                                      ["i94port", "arrival_city_name", "input_file"]).collect()
    survivors = {r[0]: r for r in brute_force_survivors(rows)}
    sizes = {}
    for r in rows:
        sizes[r[0]] = sizes.get(r[0], 0) + 1
    expect = sorted((c, n, survivors[c][1], survivors[c][2], survivors[c][3]) for c, n in sizes.items() if n > 1)
    assert [tuple(r) for r in out] == expect


def test_gold_does_not_depend_on_input_partitioning(spark):
    root = data_dir("odd")
    staged = jobs.staged_arrivals(spark, root)
    origins, airports = jobs.origin_table(spark, root), jobs.airport_table(spark, root)
    one = gold.gold_arrivals(staged.coalesce(1), origins, airports)
    many = gold.gold_arrivals(staged.repartition(13), origins, airports)
    assert sorted_rows(one) == sorted_rows(many)


def test_matched_plus_unmatched_is_total(spark):
    root = data_dir("odd")
    for job in (jobs.audit_origin_coverage, jobs.audit_port_coverage):
        r = job(spark, root).first()
        assert r.matched_rows + r.unmatched_rows == r.total_rows
        assert r.joined_rows >= r.matched_rows
