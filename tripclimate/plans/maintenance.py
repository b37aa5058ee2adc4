"""Lake maintenance: reloads, de-duplication, versioned tables and freshness.

Plain Parquet has no transactions, so a replaced table is written as a new
version folder and becomes current only when a row naming it is appended to
the table's version log; readers follow the log. Nothing is deleted: an
interrupted write leaves an unreferenced folder and the previous version in
place.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripclimate.functions.columns import utc_timestamp
from tripclimate.operators.tables import asc_nulls_last, keep_first, save_table
from tripclimate.plans.extract import merge_extracts


def upsert_by_key(current: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Rows of ``batch`` plus rows of ``current`` whose key the batch lacks.

    Merging the same batch again gives the same rows.
    """
    keys = batch.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    kept = current.join(keys, F.col(key) == F.col("_k"), "left_anti")
    return kept.unionByName(batch)


def dedupe_by_fingerprint(df: DataFrame, key: str = "id", prefer: str = "file_id") -> DataFrame:
    """One row per fingerprint; among copies, the smallest ``prefer`` value survives."""
    return keep_first(df, [key], [asc_nulls_last(prefer)])


def write_version(df: DataFrame, root: str, version: str | None = None, source: str | None = None) -> str:
    """Write ``df`` as a new version of the table at ``root`` and make it current.

    The data goes to ``<root>/data/version=<v>``; only after it is complete is
    ``v`` appended to ``<root>/versions``, with the stream batch it came from, if any.
    Returns the version.
    """
    version = version or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    df.write.mode("overwrite").parquet(f"{root}/data/version={version}")
    spark = df.sparkSession
    log = spark.createDataFrame([(version, dt.datetime.now(dt.timezone.utc), source)],
                                "version string, committed_at timestamp, source string")
    log.coalesce(1).write.mode("append").parquet(f"{root}/versions")
    return version


def version_log(spark: SparkSession, root: str) -> DataFrame | None:
    """The version log of the table at ``root``, or None before its first version."""
    try:
        return spark.read.parquet(f"{root}/versions")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def current_version(spark: SparkSession, root: str) -> str | None:
    """The latest committed version of the table at ``root``, or None."""
    log = version_log(spark, root)
    return None if log is None else log.agg(F.max("version").alias("v")).first()["v"]


def is_published(spark: SparkSession, root: str, source: str) -> bool:
    """Whether the version log has a version from this stream batch."""
    log = version_log(spark, root)
    return log is not None and not log.where(F.col("source") == source).isEmpty()


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The current version of the table at ``root``."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return read_version(spark, root, version)


def read_version(spark: SparkSession, root: str, version: str) -> DataFrame:
    """One version of the table at ``root``."""
    return spark.read.parquet(f"{root}/data/version={version}")


def data_freshness(files: DataFrame, loads: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per dataset: files logged, the latest load time and its age in whole hours at ``as_of``."""
    joined = files.select("dataset", "input_file", "file_id").join(
        loads.select("file_id", "loaded_at"), "file_id", "left")
    agg = joined.groupBy("dataset").agg(F.countDistinct("input_file").alias("files"),
                                        F.max("loaded_at").alias("last_loaded_at"))
    age = F.floor((F.unix_seconds(utc_timestamp(as_of)) - F.unix_seconds("last_loaded_at")) / 3600)
    return agg.select("dataset", "files", "last_loaded_at", age.cast("bigint").alias("age_hours"))


def _dedupe_sql():
    from tripclimate.plans.gold import GOLD_TEMPERATURES_SQL
    return f"""
SELECT id, dt, average_temp, average_temp_uncertainty, state_name, "timestamp", year, month,
       country_name, canon_country_name, file_id
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY file_id ASC NULLS LAST) AS rn
      FROM ({GOLD_TEMPERATURES_SQL}) g) r
WHERE rn = 1
"""


DEDUPE_TEMPERATURES_SQL = _dedupe_sql()


def upsert_versioned(spark: SparkSession, root: str, batch: DataFrame, key: str) -> DataFrame:
    """Merge a ``batch`` into the current version of the table at ``root`` as a new version; returns that.

    The batch is computed once and saved, then merged. The merged table is written in full before
    it is committed in the version log. (Gold arrivals have :func:`arrival_store.upsert` instead.)
    """
    batch, version = save_table(batch, "reload"), current_version(spark, root)
    merged = batch if version is None else upsert_by_key(read_version(spark, root, version), batch, key)
    return read_version(spark, root, write_version(merged, root))


def apply_extract(spark: SparkSession, root: str, batch: DataFrame, key: str = "Id",
                  ts: str = "SystemModStamp") -> DataFrame:
    """Merge an extract into the current version of ``root`` (newest change wins) as a new version."""
    version = current_version(spark, root)
    merged = batch if version is None else merge_extracts(read_version(spark, root, version), batch, key, ts)
    return read_version(spark, root, write_version(merged, root))
