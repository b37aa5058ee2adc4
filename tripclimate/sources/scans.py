"""Scans: raw tables with declared schemas, CSV trees and delimited files.

Every scan takes a path and a schema, so Spark never runs an inference job and
filters and projections written later reach the file reader.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripclimate.functions.columns import relative_path
from tripclimate.schemas import RAW_SCHEMAS
from tripclimate.sources.sinks import CSV_OPTIONS, folder_texts

#: Separators of raw CSV files that don't use commas.
SEPARATORS = {"city_demographics": ";"}


def table_path(root: str, name: str) -> str:
    """Path of a raw table ``name`` stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str, with_file: bool = False) -> DataFrame:
    """Read raw table ``name`` from ``root`` with its declared schema.

    The table is ``<name>.parquet`` or, if there is none, ``<name>.csv`` with a header
    and its columns in the schema's order.

    ``with_file=True`` adds ``input_file``: the path of the file each row came
    from, relative to ``root``.
    """
    schema = RAW_SCHEMAS[name]
    try:
        df = spark.read.schema(schema).parquet(table_path(root, name))
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        csv = spark.read.schema(schema).options(**CSV_OPTIONS).option("sep", SEPARATORS.get(name, ","))
        df = csv.csv(f"{root.rstrip('/')}/{name}.csv")
    if with_file:
        df = df.withColumn("input_file", relative_path(F.col("_metadata.file_path"), root))
    return df


def scan_lookup(spark: SparkSession, lake_root: str, name: str) -> DataFrame:
    """Read a published lookup (``sas_countries``, ``country_codes``, ``airport_codes``...) by name."""
    return spark.read.parquet(f"{lake_root.rstrip('/')}/lookups/{name}")


def scan_snapshot(spark: SparkSession, path: str, fmt: str = "parquet",
                  schema: T.StructType | None = None, **options) -> DataFrame:
    """Read a snapshot in any file format; with a schema, no inference runs."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             sep: str = ",", header: bool = True) -> DataFrame:
    """Read header CSV with a declared schema (or inferred types when none is given)."""
    reader = spark.read.option("header", header).option("sep", sep)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def scan_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ";") -> DataFrame:
    """Read a header file separated by ``sep`` (semicolon by default)."""
    return scan_csv(spark, path, schema=schema, sep=sep)


def scan_partitioned(spark: SparkSession, root: str, schema: T.StructType, fmt: str = "csv",
                     where=None, by: list[str] | None = None) -> DataFrame:
    """Read a ``key=value`` folder tree, recovering the partition columns.

    ``schema`` lists data and partition columns. A ``where`` condition on the
    partition columns prunes folders before any file is opened. ``by`` names the partition
    columns of a tree from :func:`sinks.sink_partitioned_csv`, whose empty texts are restored.
    """
    reader = spark.read.schema(schema).option("basePath", root)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
    df = folder_texts(reader.format(fmt).load(root), by or [])
    return df.where(where) if where is not None else df
