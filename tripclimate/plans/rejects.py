"""Arrival rows that don't reach gold, each with the reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripclimate.operators.tables import save_table, split_repeated
from tripclimate.plans import gold
from tripclimate.plans.lookups import AIRPORT_LOOKUP_SQL, ORIGIN_LOOKUP_SQL
from tripclimate.plans.staging import STAGED_ARRIVALS_SQL

#: Reason of every row in scope but the one kept of its record.
REPEATED = "repeated record"


def with_reason(staged: DataFrame, origins: DataFrame, airports: DataFrame) -> DataFrame:
    """Staged arrivals with ``arrival_city_name`` and ``reason``, the first rule that keeps a row out of gold.

    Rows in scope get the reason :data:`REPEATED`; one of each record isn't rejected after all.
    """
    def holds(condition: Column) -> Column:
        return F.coalesce(condition, F.lit(False))

    o = save_table(origins.select(
        F.col("sas_code").alias("_code"), holds(F.col("canon_country_name").isin(*gold.ORIGIN_COUNTRIES)).alias("_from")), "origins")
    a = save_table(airports.select(
        F.col("canon_iata_code").alias("_port"), holds(F.col("country_code2") == gold.ARRIVAL_COUNTRY).alias("_to"),
        F.col("city_name").alias("arrival_city_name")), "airports")
    reason = (F.when(F.col("i94cit").isNull() | F.col("i94port").isNull(), "missing key")
              .when(F.col("_code").isNull(), "unknown origin")
              .when(F.col("_port").isNull(), "unknown port")
              .when(~(F.col("_from") & F.col("_to")), "out of scope").otherwise(REPEATED))
    return (staged.join(o, staged["i94cit"] == o["_code"], "left").join(a, staged["i94port"] == a["_port"], "left")
            .withColumn("reason", reason).drop("_code", "_port", "_from", "_to"))


def part_rows(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows that gold keeps and the rejected ones. Only rows in scope whose ``cicid`` is repeated there are ranked."""
    in_scope = F.col("reason") == REPEATED
    once, others = split_repeated(judged.where(in_scope), "cicid")
    ranked = others.withColumn("_rank", F.row_number().over(Window.partitionBy("cicid").orderBy(*gold.survivor_order())))
    return (once.unionByName(ranked.where(F.col("_rank") == 1).drop("_rank")),
            judged.where(~in_scope).unionByName(ranked.where(F.col("_rank") > 1).drop("_rank")))


def unaccounted_files(read: DataFrame, *parts: DataFrame) -> DataFrame:
    """Files whose rows in ``read`` aren't as many as in all ``parts`` together."""
    rows = read.select("input_file", F.lit(1).alias("n"))
    for part in parts:
        rows = rows.union(part.select("input_file", F.lit(-1)))
    return rows.groupBy("input_file").agg(F.sum("n").alias("missing_rows")).where(F.col("missing_rows") != 0)


# DuckDB statement for the rejected rows over the raw tables.
REJECTED_ARRIVALS_SQL = f"""
WITH staged AS ({STAGED_ARRIVALS_SQL}), origins AS ({ORIGIN_LOOKUP_SQL}), airports AS ({AIRPORT_LOOKUP_SQL}),
judged AS (
  SELECT s.*, a.city_name AS arrival_city_name,
         CASE WHEN s.i94cit IS NULL OR s.i94port IS NULL THEN 'missing key'
              WHEN o.sas_code IS NULL THEN 'unknown origin'
              WHEN a.canon_iata_code IS NULL THEN 'unknown port'
              WHEN a.country_code2 = '{gold.ARRIVAL_COUNTRY}' AND o.canon_country_name IN {gold.ORIGIN_COUNTRIES}
              THEN '{REPEATED}' ELSE 'out of scope' END AS reason
  FROM staged s LEFT JOIN origins o ON s.i94cit = o.sas_code LEFT JOIN airports a ON s.i94port = a.canon_iata_code
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY reason, cicid ORDER BY {
      ", ".join(f'"{c}" NULLS LAST' for c in gold.SURVIVOR_ORDER + gold.TIE_BREAK)}) AS rn
  FROM judged
)
SELECT cicid, i94cit, i94port, input_file, reason FROM ranked WHERE reason <> '{REPEATED}' OR rn > 1
"""
