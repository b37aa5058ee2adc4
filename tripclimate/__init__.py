"""Travel-arrival and land-temperature data lake on Spark.

The package turns raw arrival records, monthly land temperatures and a few
geographic lookups into published lookups, a staged zone, wide "gold" tables
with file lineage, data-quality audits and climate analytics. Every operator
takes and returns Spark DataFrames or Columns; paths, scope and load times are
arguments.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
