"""Row identity, saved intermediate tables and drop lists for tables of documents."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripclimate.session import fresh_dir, workspace_dir


#: Rows that Spark hands to a Python worker at once, where they hold whole texts.
TEXTS_AT_ONCE = 1000


def texts_in_small_batches(spark: SparkSession) -> None:
    """Have the session hand rows to Python workers in batches of at most :data:`TEXTS_AT_ONCE`.

    A batch is held several times over, by the executor and by the worker, and neither gives
    its memory back soon. The setting stays on, since Spark reads it when a result is computed.
    A smaller setting of the session is kept.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= TEXTS_AT_ONCE:
        spark.conf.set(key, TEXTS_AT_ONCE)


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The table of documents below ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def save(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder on shared storage and read it back.

    What follows survives lost executors, and Spark knows the table's size in
    bytes, so it broadcasts it only below ``spark.sql.autoBroadcastJoinThreshold``.
    """
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``df`` computed once, in the shared checkpoint folder."""
    workspace_dir(spark)
    return df.checkpoint()


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_locator(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` plus a column saying where each row is stored, and that column's name.

    The locator (file and row number) tells rows apart even when their ids are
    null or repeated. Rows that don't come straight from files are saved first.
    """
    name = free_name(docs, "locator")
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    try:
        return docs.withColumn(name, place), name
    except AnalysisException:
        return save(spark, docs, "documents").withColumn(name, place), name


def without_rows(spark: SparkSession, located: DataFrame, name: str, dropped: DataFrame) -> DataFrame:
    """``located`` (from :func:`with_locator`) without the rows whose locators ``dropped`` lists."""
    gone = save(spark, dropped.select(F.col(name).alias("gone")), "dropped")
    kept = located.join(gone, F.col(name) == F.col("gone"), "left_anti")
    return kept.drop(name)
