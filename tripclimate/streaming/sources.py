"""Streaming scans of delivered raw files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripclimate.functions.columns import relative_path
from tripclimate.schemas import RAW_SCHEMAS


def file_stream(spark: SparkSession, landing: str, table: str, fmt: str = "parquet",
                max_files_per_trigger: int | None = None, stamp_file: bool = False) -> DataFrame:
    """Stream the raw ``table`` files delivered anywhere below ``landing``.

    Files are read with the table's declared schema; the stream's checkpoint
    remembers which files were processed, so a restart picks up only new ones.
    ``stamp_file=True`` adds ``input_file``, the file's path relative to
    ``landing``.
    """
    reader = (spark.readStream.format(fmt).schema(RAW_SCHEMAS[table])
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.load(landing)
    if stamp_file:
        df = df.withColumn("input_file", relative_path(F.col("_metadata.file_path"), landing))
    return df
