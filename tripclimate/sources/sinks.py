"""Sinks: partitioned CSV, Parquet tables, load-hour partitions, JDBC, catalog.

Writers keep each folder's semantics explicit: ``overwrite`` on a partitioned
table replaces only the partitions the batch writes (dynamic overwrite), and a
``rebalance`` hint before a partitioned write lets adaptive execution split a
hot partition value across several tasks instead of one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripclimate.functions.columns import load_partition


#: CSV settings that round-trip values exactly: no trimming of padded text,
#: microsecond timestamps, quoted multi-line values.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "multiLine": "true",
    "escape": '"',
}


def _balanced(df: DataFrame, by: list[str]) -> DataFrame:
    return df.hint("rebalance", *by) if by else df.hint("rebalance")


def name_folders(df: DataFrame, by: list[str]) -> DataFrame:
    """``df`` with empty texts in the partition columns ``by`` as ``~``, since a folder can't have an empty name.

    Texts of tildes alone get one more, so that :func:`folder_texts` restores every text.
    """
    names = [f.name for f in df.schema if f.name in by and f.dataType.typeName() == "string"]
    return df.withColumns({c: F.when(F.col(c).rlike("^~*$"), F.concat(c, F.lit("~"))).otherwise(F.col(c)) for c in names})


def folder_texts(df: DataFrame, by: list[str]) -> DataFrame:
    """Undo :func:`name_folders` after reading; filters on the result still prune folders."""
    names = [f.name for f in df.schema if f.name in by and f.dataType.typeName() == "string"]
    return df.withColumns({c: F.when(F.col(c).rlike("^~+$"), F.substring(c, 2, 1 << 30)).otherwise(F.col(c)) for c in names})


def sink_partitioned_csv(df: DataFrame, path: str, by: list[str], mode: str = "overwrite") -> None:
    """Write a header CSV tree partitioned by ``by``; ``overwrite`` replaces the tree.

    Time goes into making many small files more than into bytes, so the shuffle's
    partitions are not merged by size; hot ones are still split. Empty texts and nulls get folders of
    their own (see :func:`name_folders`).
    """
    conf, key = df.sparkSession.conf, "spark.sql.adaptive.coalescePartitions.enabled"
    before = conf.get(key)
    conf.set(key, "false")
    try:
        _balanced(name_folders(df, by), by).write.mode(mode).partitionBy(*by).options(**CSV_OPTIONS).csv(path)
    finally:
        conf.set(key, before)


def sink_parquet(df: DataFrame, path: str, mode: str = "overwrite", by: list[str] | None = None) -> None:
    """Write a Parquet table, replacing it by default."""
    writer = _balanced(df, by or []).write.mode(mode)
    if by:
        writer = writer.partitionBy(*by).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def sink_load_partition(df: DataFrame, path: str, load_ts: dt.datetime, mode: str = "append",
                        fmt: str = "parquet") -> None:
    """Write a batch under the ``load_year/load_month/load_day/load_hour`` of ``load_ts``.

    ``append`` adds files to that hour; ``overwrite`` replaces that hour only and
    leaves every other load hour untouched. All rows go to one folder, so each task
    writes its own file and no repartitioning is needed. A batch without rows
    leaves a file too, so the table can always be read.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError(f"mode must be append or overwrite, not {mode!r}")
    hour = "/".join(f"{name}={value}" for name, value in load_partition(load_ts).items())
    df.write.mode(mode).format(fmt).save(f"{path}/{hour}")


def sink_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
              properties: dict | None = None) -> None:
    """Copy a table into a relational database over JDBC."""
    df.write.jdbc(url=url, table=table, mode=mode, properties=properties or {})


def register_tables(spark: SparkSession, tables: dict) -> list[str]:
    """Expose tables to SQL by name.

    A DataFrame becomes a temporary view. A folder path (optionally
    ``(path, format)``) becomes an external catalog table whose partition folders
    are discovered, so ``spark.sql`` can query and prune them. It replaces an external
    table of that name; a managed table or a view is never touched.
    """
    names = []
    for name, source in tables.items():
        if isinstance(source, DataFrame):
            source.createOrReplaceTempView(name)
        else:
            path, fmt = source if isinstance(source, tuple) else (source, "parquet")
            if spark.catalog.tableExists(name):
                if spark.catalog.getTable(name).tableType != "EXTERNAL":
                    raise ValueError(f"{name} is taken by a table that was not registered from a folder")
                spark.sql(f"DROP TABLE {name}")  # only its entry; the files stay
            spark.catalog.createTable(name, path=path, source=fmt)
            try:
                spark.catalog.recoverPartitions(name)
            except Exception as err:  # an unpartitioned table has nothing to recover
                if "not partitioned" not in str(err).lower() and "NOT_A_PARTITIONED_TABLE" not in str(err):
                    raise
        names.append(name)
    return names
