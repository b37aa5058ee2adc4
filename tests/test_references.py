"""Audits that read the checked table once, whatever the number of checks."""

from __future__ import annotations

from tests.conftest import data_dir
from tripclimate import jobs
from tripclimate.plans.quality import audit_references, audit_repeats_around_joins


def test_missing_and_null_keys_are_counted_per_check(spark):
    fact = spark.createDataFrame([("a", 1), ("a", 2), ("b", 2), (None, 9)], "port string, code int")
    ports = spark.createDataFrame([("b",), ("b",), (None,)], "name string")
    codes = spark.createDataFrame([(1,), (2,), (9,)], "id int")
    checks = {"ports": ("port", ports, "name"), "codes": ("code", codes, "id")}
    assert {tuple(r) for r in audit_references(fact, checks).collect()} == {("ports", 3, 2), ("codes", 0, 0)}
    assert {tuple(r) for r in audit_references(fact.limit(0), checks).collect()} == {("ports", 0, 0), ("codes", 0, 0)}


def arrival_scans(df) -> int:
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return sum("Relation" in line and "cicid" in line for line in plan.splitlines())


def test_gold_is_planned_once(spark):
    assert arrival_scans(jobs.audit_gold_references(spark, data_dir("sf0.001"))) == 1


def test_repeats_before_and_after_a_join_that_multiplies_rows(spark):
    fact = spark.createDataFrame([(1, "a", 7), (1, "b", 7), (2, "a", 7), (3, "c", 7), (3, "c", 7), (None, "a", 7), (4, None, 7)],
                                 "id int, port string, code int")
    ports = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "name string")
    lookups = {"port": (ports, "name"), "code": (spark.createDataFrame([(7,)], "number int"), "number")}
    # joined: id 1 three times, id 2 twice, the missing id twice
    assert {tuple(r) for r in audit_repeats_around_joins(fact, lookups, "id").collect()} == {("raw", 2, 3), ("joined", 2, 5)}
    assert {tuple(r) for r in audit_repeats_around_joins(fact.limit(0), lookups, "id").collect()} == {("raw", 0, 0), ("joined", 0, 0)}


def test_repeated_ids_take_one_scan_beside_gold(spark):
    assert arrival_scans(jobs.audit_repeated_cicid(spark, data_dir("sf0.001"))) == 2
