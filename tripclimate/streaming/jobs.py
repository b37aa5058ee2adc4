"""Runnable streaming jobs over a landing folder of delivered raw files.

Each function starts a stream that processes the files available now and
stops (``availableNow``); run it again later, with the same checkpoint, to pick
up files delivered since. ``reference_root`` holds the raw lookup tables.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripclimate import jobs
from tripclimate.streaming import ingest
from tripclimate.streaming.sources import file_stream


def ingest_arrivals(spark: SparkSession, landing: str, reference_root: str, lake_root: str,
                    checkpoint: str, route_counts: bool = False,
                    files_per_batch: int | None = None) -> StreamingQuery:
    """Load delivered arrival files into gold (read with :func:`ingest.arrival_gold`).

    With ``route_counts`` it also keeps distinct scoped records per route and
    month (read with :func:`ingest.route_volume`).
    """
    loader = ingest.ArrivalLoader(jobs.origin_table(spark, reference_root),
                                  jobs.airport_table(spark, reference_root), lake_root,
                                  route_counts=route_counts)
    stream = file_stream(spark, landing, "arrivals", max_files_per_trigger=files_per_batch)
    return ingest.run_batches(stream, loader, checkpoint)


def ingest_staged_arrivals(spark: SparkSession, staged_root: str, reference_root: str, lake_root: str,
                           checkpoint: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Load new files of the staged arrivals tree into gold, resuming where the last run stopped."""
    loader = ingest.ArrivalLoader(jobs.origin_table(spark, reference_root),
                                  jobs.airport_table(spark, reference_root), lake_root, staged=True)
    return ingest.run_batches(ingest.staged_stream(spark, staged_root, files_per_batch), loader, checkpoint)


def ingest_temperatures(spark: SparkSession, landing: str, lake_root: str, checkpoint: str,
                        files_per_batch: int | None = None) -> StreamingQuery:
    """Load delivered temperature files into gold (read with :func:`ingest.temperature_gold`)."""
    stream = file_stream(spark, landing, "land_temperatures", max_files_per_trigger=files_per_batch,
                         stamp_file=True)
    return ingest.run_batches(stream, ingest.TemperatureLoader(lake_root), checkpoint)


def stage_arrivals(spark: SparkSession, landing: str, staging_path: str, checkpoint: str,
                   files_per_batch: int | None = None) -> StreamingQuery:
    """Append delivered arrival files to the staged CSV tree (year, month, port)."""
    stream = file_stream(spark, landing, "arrivals", max_files_per_trigger=files_per_batch)
    return ingest.stage_stream(stream, staging_path, checkpoint)


def country_means(spark: SparkSession, landing: str, out: str, checkpoint: str,
                  files_per_batch: int | None = None) -> StreamingQuery:
    """Keep monthly country mean temperatures over delivered files as versions of ``out``."""
    stream = file_stream(spark, landing, "land_temperatures", max_files_per_trigger=files_per_batch,
                         stamp_file=True)
    return ingest.publish_aggregate(ingest.running_country_means(stream), out, checkpoint)


def orphan_port_counts(spark: SparkSession, landing: str, reference_root: str, out: str,
                       checkpoint: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Keep arrival rows per port missing from the airport lookup as versions of ``out``."""
    stream = file_stream(spark, landing, "arrivals", max_files_per_trigger=files_per_batch)
    counts = ingest.running_orphan_counts(stream, jobs.airport_table(spark, reference_root))
    return ingest.publish_aggregate(counts, out, checkpoint)
