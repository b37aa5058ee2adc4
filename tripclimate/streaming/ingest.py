"""Incremental loads driven by file streams.

Streams write the same tables as the batch loads, and each batch is one load. A batch is
known by its stream's id (kept in the stream's checkpoint) and its number: it is skipped
only if that very batch is in the load log, so several streams, new checkpoints and batch
loads can share a lake.

Gold arrivals are the survivors across all loads under the same rule as the batch job, so
the outcome does not depend on how files were split into batches. Route counts are
maintained from the change of survivor that new loads cause.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripclimate.operators.tables import keep_first, keep_first_wide, save_table
from tripclimate.plans import arrival_store, gold, maintenance, staging
from tripclimate.plans.analytics import ROUTE, country_month_temperature
from tripclimate.plans.arrival_store import arrival_gold
from tripclimate.plans.gold import temperature_gold
from tripclimate.session import workspace_dir
from tripclimate.sources.sinks import CSV_OPTIONS, folder_texts, name_folders


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id Spark keeps in a stream's checkpoint: the same after a restart, another for a new checkpoint."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


class Loader:
    """A ``foreachBatch`` handler that loads each batch once.

    Called without a stream's id, the handler itself counts as one stream.
    """

    dataset: str

    def __init__(self, lake_root: str, reason: str):
        self.lake_root, self.reason, self.own_id = lake_root, reason, uuid.uuid4().hex

    def build(self, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The staged batch and the rows to store."""
        raise NotImplementedError

    def __call__(self, batch: DataFrame, batch_id: int, stream: str | None = None) -> None:
        source = f"{stream or self.own_id}/{batch_id}"
        if not gold.is_loaded(batch.sparkSession, self.lake_root, self.dataset, source):
            staged, rows = self.build(batch)
            gold.write_load(rows, gold.file_log(staged, self.dataset), self.lake_root, self.dataset,
                            dt.datetime.now(dt.timezone.utc), reason=self.reason, source=source)


class ArrivalLoader(Loader):
    """Loads delivered arrival files into gold.

    The scoped lookups are computed and checkpointed once when the handler is
    created. Each batch stores its best row per ``cicid``. With ``route_counts`` it also
    keeps a versioned table of distinct scoped records per route and month. ``staged=True``
    takes batches that are already staged (from :func:`staged_stream`).
    """

    dataset = gold.ARRIVALS_DATASET

    def __init__(self, origins: DataFrame, airports: DataFrame, lake_root: str,
                 route_counts: bool = False, reason: str = "initial", staged: bool = False):
        super().__init__(lake_root, reason)
        workspace_dir(origins.sparkSession)
        self.scoped = gold.scope_lookups(origins, airports)
        self.route_counts, self.staged = route_counts, staged

    def build(self, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        staged = save_table(batch, "staged-batch") if self.staged else staging.stage_arrivals(batch)
        best = keep_first_wide(gold.join_scope(staged, self.scoped), "cicid", gold.survivor_order())
        # Sorted files give tight cicid ranges per row group, which later range filters skip by.
        return staged, best.select(*gold.STORED_ARRIVAL_COLUMNS).sortWithinPartitions("cicid")

    def __call__(self, batch: DataFrame, batch_id: int, stream: str | None = None) -> None:
        super().__call__(batch, batch_id, stream)
        if self.route_counts:
            publish_route_volume(batch.sparkSession, self.lake_root)


def _routes_root(lake_root: str) -> str:
    return f"{lake_root.rstrip('/')}/{gold.ARRIVALS_DATASET}/route_volume"


def counted_loads(spark: SparkSession, lake_root: str) -> DataFrame:
    """Ids of the loads whose rows count."""
    return gold.live_files(spark, lake_root, gold.ARRIVALS_DATASET).select("load_id").distinct()


def route_volume(spark: SparkSession, lake_root: str, loads: DataFrame | None = None) -> DataFrame:
    """Distinct scoped records per route and month over all loads of a lake (or over ``loads``).

    The published counts are brought up to date with loads that came after them. Earlier
    rows are read only for the ids that those touch; a range filter on ``cicid`` (ids grow
    over time) lets the Parquet reader skip row groups of old deliveries. If a load hour
    that was counted has been overwritten since, or records were replaced or withdrawn, all are counted anew.
    """
    if arrival_store.has_replacements(spark, lake_root):
        return arrival_gold(spark, lake_root).groupBy(*ROUTE).agg(F.count(F.lit(1)).alias("arrivals"))
    root, order = _routes_root(lake_root), gold.survivor_order(ROUTE)
    live = counted_loads(spark, lake_root) if loads is None else loads
    rows = gold.read_committed(spark, lake_root, gold.ARRIVALS_DATASET).join(live, "load_id", "left_semi")
    version = maintenance.current_version(spark, root)
    counted = None if version is None else spark.read.parquet(f"{root}/counted/version={version}")
    if counted is None or not counted.join(live, "load_id", "left_anti").isEmpty():
        survivors = keep_first(rows, ["cicid"], order)
        return survivors.groupBy(*ROUTE).agg(F.count(F.lit(1)).alias("arrivals"))
    current = maintenance.read_current(spark, root)
    new = rows.join(counted, "load_id", "left_anti")
    bounds = new.agg(F.min("cicid").alias("lo"), F.max("cicid").alias("hi")).first()
    if bounds["lo"] is None and new.isEmpty():
        return current
    ids = new.select(F.col("cicid").alias("_c")).distinct()
    in_range = F.col("cicid").isNull() if bounds["lo"] is None else (
        F.col("cicid").isNull() | F.col("cicid").between(bounds["lo"], bounds["hi"]))
    earlier = (rows.where(in_range).join(counted, "load_id", "left_semi")
               .join(ids, F.col("cicid").eqNullSafe(F.col("_c")), "left_semi"))
    changes = [keep_first(earlier.unionByName(new), ["cicid"], order).select(*ROUTE, F.lit(1).alias("d")),
               keep_first(earlier, ["cicid"], order).select(*ROUTE, F.lit(-1).alias("d"))]
    total = current.select(*ROUTE, F.col("arrivals").alias("d"))
    for change in changes:
        total = total.unionByName(change)
    return (total.groupBy(*ROUTE).agg(F.sum("d").cast("bigint").alias("arrivals"))
            .where(F.col("arrivals") != 0))


def publish_route_volume(spark: SparkSession, lake_root: str) -> None:
    """Publish :func:`route_volume` as a new version, with the ids of the loads it counts."""
    root, version = _routes_root(lake_root), gold.new_load_id()
    path = f"{root}/counted/version={version}"
    counted_loads(spark, lake_root).write.parquet(path)
    maintenance.write_version(route_volume(spark, lake_root, spark.read.parquet(path)), root, version)


class TemperatureLoader(Loader):
    """Loads delivered temperature files into gold."""

    dataset = gold.TEMPERATURES_DATASET

    def __init__(self, lake_root: str, start_year: int = staging.DEFAULT_START_YEAR,
                 shift_years: int = staging.DEFAULT_SHIFT_YEARS, reason: str = "initial"):
        super().__init__(lake_root, reason)
        self.start_year, self.shift_years = start_year, shift_years

    def build(self, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        staged = staging.stage_temperatures(batch, self.start_year, self.shift_years)
        return staged, gold.gold_temperatures(staged)


def run_batches(stream: DataFrame, handler, checkpoint: str) -> StreamingQuery:
    """Run ``handler`` on every micro-batch of the files available now, then stop."""
    def load(batch: DataFrame, batch_id: int) -> None:
        handler(batch, batch_id, stream_id(batch.sparkSession, checkpoint))

    return (stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def staged_stream(spark: SparkSession, staged_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream new files of the staged arrivals CSV tree, with its partition columns."""
    reader = (spark.readStream.schema(staging.staged_arrival_schema()).options(**CSV_OPTIONS))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return folder_texts(reader.csv(staged_root), staging.ARRIVAL_STAGE_PARTITIONS).select(*staging.STAGED_ARRIVAL_COLUMNS)


def stage_stream(stream: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Append delivered arrivals to the staged CSV tree (year, month, port).

    The file sink commits each batch in its log exactly once; the checkpoint
    skips delivered files already staged. Rows are dealt to tasks by folder, so a batch
    adds one file to each folder, not one for every delivered file.
    """
    staged = name_folders(staging.stage_arrivals(stream), staging.ARRIVAL_STAGE_PARTITIONS)
    tasks = int(stream.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (staged.repartition(tasks, *staging.ARRIVAL_STAGE_PARTITIONS).writeStream.format("csv").options(**CSV_OPTIONS)
            .partitionBy(*staging.ARRIVAL_STAGE_PARTITIONS)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(path))


def running_country_means(stream: DataFrame, start_year: int = staging.DEFAULT_START_YEAR,
                          shift_years: int = staging.DEFAULT_SHIFT_YEARS) -> DataFrame:
    """Running monthly means per country over a stream of temperature files.

    No watermark: a late reading for an old month updates that month.
    """
    return country_month_temperature(staging.stage_temperatures(stream, start_year, shift_years))


def running_orphan_counts(stream: DataFrame, airports: DataFrame) -> DataFrame:
    """Running arrival rows per port that has no airport in the lookup."""
    known = save_table(airports.select(F.col("iata_code").alias("_k"))
                       .where(F.col("_k").isNotNull()).distinct(), "known-ports")
    ports = stream.select("i94port").where(F.col("i94port").isNotNull())
    orphans = ports.join(known, F.col("i94port") == F.col("_k"), "left_anti")
    return orphans.groupBy("i94port").agg(F.count(F.lit(1)).alias("rows"))


def publish_aggregate(result: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Keep a running aggregate's full result as the current version of ``root``.

    Each trigger writes the complete result as a new version, named in the version log with
    the stream's id and batch number; a replayed batch finds itself there and is skipped.

    The result is small, since it is written in full each time. A new stream keeps it in as many
    parts as there are cores: every part costs a task, a state file and a result file per batch.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        source = f"{stream_id(batch.sparkSession, checkpoint)}/{batch_id}"
        if not maintenance.is_published(batch.sparkSession, root, source):
            maintenance.write_version(batch, root, source=source)

    conf, key = result.sparkSession.conf, "spark.sql.shuffle.partitions"
    usual = conf.get(key)
    conf.set(key, min(int(usual), result.sparkSession.sparkContext.defaultParallelism))
    try:  # a stream takes its settings over when it starts
        return (result.writeStream.outputMode("complete").foreachBatch(publish)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    finally:
        conf.set(key, usual)
