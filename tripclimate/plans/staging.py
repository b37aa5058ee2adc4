"""Staging: typed, lineage-stamped copies of the raw snapshots as CSV trees.

Staging keeps every source row (repeats included) and only adds derived
columns; cleaning happens on the way to gold.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripclimate.functions.columns import (canonical_upper, leading_integer, parse_date,
                                           row_fingerprint, shift_year)
from tripclimate.operators.tables import filter_after_year
from tripclimate.schemas import ARRIVAL_TYPES, STAGED_ARRIVAL_COLUMNS, STAGED_TEMPERATURE_COLUMNS
from tripclimate.sources.scans import scan_partitioned
from tripclimate.sources.sinks import CSV_OPTIONS, folder_texts, sink_partitioned_csv

#: Partition columns of the staged zone.
ARRIVAL_STAGE_PARTITIONS = ["year", "month", "i94port"]
TEMPERATURE_STAGE_PARTITIONS = ["year", "month", "country_name"]
#: Readings are moved this many years later so their months meet the arrivals.
DEFAULT_SHIFT_YEARS = 4
#: Only readings whose shifted year is after this year are staged.
DEFAULT_START_YEAR = 2000


def stage_arrivals(src: DataFrame) -> DataFrame:
    """Typed arrival rows with ``year``, ``month``, ``birth_year`` and ``input_file``.

    Whole-number doubles become integers (``cicid`` and ``admnum`` big
    integers). ``input_file`` is the delivered file a row came from: an existing
    ``source_file`` (or ``input_file``) column is kept. Nothing is filtered.
    """
    lineage = "source_file" if "source_file" in src.columns else "input_file"
    typed = src.select(*[F.col(c).try_cast(t).alias(c) for c, t in ARRIVAL_TYPES.items()],
                       F.col(lineage).alias("input_file"),
                       leading_integer("biryear").alias("birth_year"))
    staged = typed.withColumns({"year": F.col("i94yr"), "month": F.col("i94mon")})
    return staged.select(*STAGED_ARRIVAL_COLUMNS)


def stage_temperatures(src: DataFrame, start_year: int = DEFAULT_START_YEAR,
                       shift_years: int = DEFAULT_SHIFT_YEARS) -> DataFrame:
    """Staged temperature readings.

    ``dt`` is parsed as ``yyyy-MM-dd`` (other forms give NULL and drop);
    ``year`` is the reading's year shifted once by ``shift_years``, and only rows
    with ``year > start_year`` are kept. ``id`` fingerprints the five source
    values, so identical readings share it and revisions do not.
    ``src`` must carry ``input_file``, the file each row came from.
    """
    source = ["dt", "AverageTemperature", "AverageTemperatureUncertainty", "State", "Country"]
    day = parse_date("dt")
    fingerprinted = src.select(
        day.alias("dt"),
        F.col("AverageTemperature").alias("average_temp"),
        F.col("AverageTemperatureUncertainty").alias("average_temp_uncertainty"),
        F.col("State").alias("state_name"),
        F.col("Country").alias("country_name"),
        row_fingerprint(*source).alias("id"),
        day.alias("timestamp"),
        F.col("input_file"),
        canonical_upper("Country").alias("canon_country_name"),
        shift_year(day, shift_years).alias("year"),
        F.month(day).alias("month"),
        F.year(day).alias("original_year"),
    )
    return filter_after_year(fingerprinted, start_year).select(*STAGED_TEMPERATURE_COLUMNS)


def write_staged_arrivals(staged: DataFrame, path: str) -> None:
    """Replace the staged arrivals tree, partitioned by year, month and port."""
    sink_partitioned_csv(staged, path, ARRIVAL_STAGE_PARTITIONS)


def write_staged_temperatures(staged: DataFrame, path: str) -> None:
    """Replace the staged temperatures tree, partitioned by year, month and country."""
    sink_partitioned_csv(staged, path, TEMPERATURE_STAGE_PARTITIONS)


def staged_arrival_schema() -> T.StructType:
    """Schema for reading the staged arrivals tree back (partition columns last)."""
    kinds = {"bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType()}
    data = [(c, kinds[t]) for c, t in ARRIVAL_TYPES.items()] + [
        ("input_file", T.StringType()), ("birth_year", T.IntegerType())]
    parts = [("year", T.IntegerType()), ("month", T.IntegerType()), ("i94port", T.StringType())]
    data = [(c, k) for c, k in data if c != "i94port"]
    return T.StructType([T.StructField(c, k, True) for c, k in data + parts])


def staged_temperature_schema() -> T.StructType:
    """Schema for reading the staged temperatures tree back (partition columns last)."""
    fields = [("dt", T.DateType()), ("average_temp", T.DoubleType()),
              ("average_temp_uncertainty", T.DoubleType()), ("state_name", T.StringType()),
              ("id", T.StringType()), ("timestamp", T.DateType()), ("input_file", T.StringType()),
              ("canon_country_name", T.StringType()), ("original_year", T.IntegerType()),
              ("year", T.IntegerType()), ("month", T.IntegerType()),
              ("country_name", T.StringType())]
    return T.StructType([T.StructField(c, k, True) for c, k in fields])


# DuckDB statements for the staged rows over the raw tables.
STAGED_ARRIVALS_SQL = r"""
SELECT TRY_CAST(cicid AS BIGINT) AS cicid, TRY_CAST(i94yr AS INTEGER) AS i94yr,
       TRY_CAST(i94mon AS INTEGER) AS i94mon, TRY_CAST(i94cit AS INTEGER) AS i94cit,
       TRY_CAST(i94res AS INTEGER) AS i94res, i94port, TRY_CAST(arrdate AS INTEGER) AS arrdate,
       TRY_CAST(i94mode AS INTEGER) AS i94mode, i94addr, TRY_CAST(depdate AS INTEGER) AS depdate,
       TRY_CAST(i94bir AS INTEGER) AS i94bir, TRY_CAST(i94visa AS INTEGER) AS i94visa,
       TRY_CAST("count" AS INTEGER) AS "count", dtadfile, visapost, occup, entdepa, entdepd, entdepu,
       matflag, TRY_CAST(biryear AS INTEGER) AS biryear, dtaddto, gender, insnum, airline,
       TRY_CAST(admnum AS BIGINT) AS admnum, fltno, visatype,
       TRY_CAST(i94yr AS INTEGER) AS year, TRY_CAST(i94mon AS INTEGER) AS month,
       source_file AS input_file,
       TRY_CAST(regexp_extract(CAST(biryear AS VARCHAR), '^(\d+)', 1) AS INTEGER) AS birth_year
FROM arrivals
"""


def _fingerprint_sql(cols: list[str]) -> str:
    parts = [f"CASE WHEN {c} IS NULL THEN '~' ELSE length(CAST({c} AS VARCHAR)) || ':' || CAST({c} AS VARCHAR) END"
             for c in cols]
    return "md5(concat_ws('|', " + ", ".join(parts) + "))"


def staged_temperatures_sql(input_file: str = "land_temperatures.parquet",
                            start_year: int = DEFAULT_START_YEAR,
                            shift_years: int = DEFAULT_SHIFT_YEARS) -> str:
    """DuckDB statement for :func:`stage_temperatures` over one raw file."""
    fp = _fingerprint_sql(["dt", "AverageTemperature", "AverageTemperatureUncertainty", "State", "Country"])
    return f"""
WITH parsed AS (
  SELECT *, CAST(try_strptime(dt, '%Y-%m-%d') AS DATE) AS d FROM land_temperatures
)
SELECT d AS dt, AverageTemperature AS average_temp,
       AverageTemperatureUncertainty AS average_temp_uncertainty, State AS state_name,
       Country AS country_name, {fp} AS id, d AS "timestamp", '{input_file}' AS input_file,
       upper(Country) AS canon_country_name, CAST(year(d) + {shift_years} AS INTEGER) AS year,
       CAST(month(d) AS INTEGER) AS month, CAST(year(d) AS INTEGER) AS original_year
FROM parsed
WHERE year(d) + {shift_years} > {start_year}
"""


STAGED_TEMPERATURES_SQL = staged_temperatures_sql()


def scan_staged_arrivals(spark, path: str, where=None):
    """Read the staged arrivals tree back; a ``where`` on year/month/port prunes folders."""
    return scan_partitioned(spark, path, staged_arrival_schema(), "csv", where, ARRIVAL_STAGE_PARTITIONS)


def scan_staged_month(spark, path: str, year: int, month: int):
    """Staged arrivals of one month; only that month's folders are listed and opened."""
    reader = spark.read.schema(staged_arrival_schema()).option("basePath", path).options(**CSV_OPTIONS)
    try:
        return folder_texts(reader.csv(f"{path}/year={year}/month={month}"), ARRIVAL_STAGE_PARTITIONS)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], staged_arrival_schema())


def scan_staged_temperatures(spark, path: str, where=None):
    """Read the staged temperatures tree back; a ``where`` on year/month/country prunes folders."""
    return scan_partitioned(spark, path, staged_temperature_schema(), "csv", where, TEMPERATURE_STAGE_PARTITIONS)
