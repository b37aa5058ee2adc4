"""Published reports that follow the gold tables: only months whose figures changed are written again.

A revision writes the rows of the changed months to a folder of its own. It counts once its months
are listed in the report's month log, in one file; readers take each month's latest version.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripclimate.operators.tables import save_table
from tripclimate.plans import analytics, gold
from tripclimate.plans.arrival_store import arrival_gold

VOLUME = "year int, month int, origin_country_name string, arrival_country_name string, arrivals bigint, temp_diff double"


def _root(lake_root: str) -> str:
    return f"{lake_root.rstrip('/')}/reports/route_volume"


def published_routes(spark: SparkSession, lake_root: str) -> DataFrame:
    """The monthly route report as last published; empty before that."""
    root = _root(lake_root)
    try:
        months = spark.read.parquet(f"{root}/months")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], VOLUME)
    latest = months.groupBy("year", "month").agg(F.max("version").alias("version"))
    rows = spark.read.schema(VOLUME + ", version string").parquet(f"{root}/data")
    return rows.join(F.broadcast(latest), ["year", "month", "version"], "left_semi").drop("version")


def revise_routes(spark: SparkSession, lake_root: str) -> DataFrame:
    """Bring the published route report in line with the lake's gold tables; returns the changed counts of arrivals.

    A route and month that one of the two reports lacks has no count there. Without new loads, nothing is written.
    """
    root, route = _root(lake_root), analytics.ROUTE
    new = save_table(analytics.route_monthly_volume(arrival_gold(spark, lake_root), gold.temperature_gold(spark, lake_root)), "routes")
    old = published_routes(spark, lake_root)
    same_route = reduce(lambda a, b: a & b, [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in route])
    both = old.alias("old").join(new.alias("new"), same_route, "full").select(
        *(F.coalesce(f"new.{c}", f"old.{c}").alias(c) for c in route),
        F.col("old.arrivals").alias("arrivals_before"), F.col("new.arrivals").alias("arrivals_after"),
        F.when(F.col("new.arrivals").isNull(), F.col("old.temp_diff")).otherwise(F.col("new.temp_diff")).alias("temp_diff"),
        (~F.col("old.temp_diff").eqNullSafe(F.col("new.temp_diff"))).alias("other_temperature"))
    counts = ~F.col("arrivals_before").eqNullSafe(F.col("arrivals_after"))
    changed = save_table(both.where(counts | F.col("other_temperature")), "changed-routes")
    if not changed.isEmpty():
        version = gold.new_load_id()
        months = save_table(changed.select("year", "month").distinct(), "changed-months")
        new.join(F.broadcast(months), ["year", "month"], "left_semi").write.parquet(f"{root}/data/version={version}")
        months.withColumn("version", F.lit(version)).coalesce(1).write.mode("append").parquet(f"{root}/months")
    return changed.where(counts).drop("other_temperature")
