"""Gold tables with file lineage: arrivals and temperatures, plus their logs.

Gold arrivals are US arrivals from the seven countries with temperature data,
enriched with origin and airport geography and reduced to one row per record
id. The lookups are broadcast, so the only shuffle of the arrivals is the one
on ``cicid`` that picks the surviving row. Whole rows take part in it only if
their id is repeated.

Each load writes three tables under ``<lake>/<dataset>``: ``data``,
``controls/files`` and ``controls/loads``, all partitioned by load hour and
stamped with the load's id. The load log is written last and marks the load as
complete. Batch jobs and streams write the same tables.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripclimate.functions.columns import canonical_upper, file_basename, file_id, utc_timestamp
from tripclimate.operators.tables import asc_nulls_last, keep_first, keep_first_wide, save_table
from tripclimate.schemas import (ARRIVAL_COLUMNS, FILE_LOG_COLUMNS, GOLD_ARRIVAL_COLUMNS, GOLD_TEMPERATURE_COLUMNS,
                                 LOAD_LOG_COLUMNS, LOAD_PARTITION_COLUMNS)
from tripclimate.sources.sinks import sink_load_partition

ARRIVALS_DATASET = "immigration"
TEMPERATURES_DATASET = "temperature"
#: Country of arrival kept in gold arrivals.
ARRIVAL_COUNTRY = "US"
#: Canonical names of the origin countries kept: the seven with temperature data.
ORIGIN_COUNTRIES = ("AUSTRALIA", "BRAZIL", "CANADA", "CHINA", "INDIA", "RUSSIA", "UNITED STATES")
#: Order that picks the surviving row of a repeated ``cicid``; the remaining
#: source columns only break ties between rows that differ elsewhere.
SURVIVOR_ORDER = ("arrival_city_name", "input_file", "i94port")
TIE_BREAK = tuple(c for c in ARRIVAL_COLUMNS + ["birth_year"] if c not in SURVIVOR_ORDER + ("cicid",))
#: Names the loads that hold all of one month; a month's latest load replaces its earlier ones.
MONTH_SOURCE = "month "
#: Reason in the load log of files that no longer count.
WITHDRAWN = "withdrawn"
#: Columns of stored arrivals: the survivor among rows of several loads depends on the file's path.
STORED_ARRIVAL_COLUMNS = GOLD_ARRIVAL_COLUMNS + ["input_file"]


def scope_origins(origins: DataFrame, names=ORIGIN_COUNTRIES) -> DataFrame:
    """Origin lookup rows of the countries in scope, as the gold origin columns."""
    return (origins.where(F.col("canon_country_name").isin(*names))
            .select(F.col("sas_code"),
                    canonical_upper("canon_country_name").alias("origin_country_name"),
                    canonical_upper("country_code2").alias("origin_country_code")))


def scope_airports(airports: DataFrame, country: str = ARRIVAL_COUNTRY) -> DataFrame:
    """Airport lookup rows in the arrival country, as the gold arrival columns."""
    return (airports.where(F.col("country_code2") == F.lit(country))
            .select(F.col("canon_iata_code").alias("_port"),
                    F.col("country_code2").alias("arrival_country"),
                    canonical_upper("country_name").alias("arrival_country_name"),
                    F.col("state_code").alias("arrival_state_code"),
                    F.col("city_name").alias("arrival_city_name")))


def scope_lookups(origins: DataFrame, airports: DataFrame, country: str = ARRIVAL_COUNTRY,
                  names=ORIGIN_COUNTRIES) -> tuple[DataFrame, DataFrame]:
    """The two lookups limited to the scope, computed once and stored, also for a long-running stream."""
    return (save_table(scope_origins(origins, names), "scoped-origins"),
            save_table(scope_airports(airports, country), "scoped-airports"))


def join_scope(staged: DataFrame, scoped: tuple[DataFrame, DataFrame],
               dataset: str = ARRIVALS_DATASET) -> DataFrame:
    """Staged arrivals inner-joined to scoped lookups from :func:`scope_lookups`."""
    o, a = scoped
    joined = (staged.join(o, staged["i94cit"] == o["sas_code"], "inner")
              .join(a, staged["i94port"] == a["_port"], "inner"))
    return joined.withColumn("file_id", file_id(dataset, "input_file")).drop("sas_code", "_port")


def scoped_arrivals(staged: DataFrame, origins: DataFrame, airports: DataFrame,
                    country: str = ARRIVAL_COUNTRY, names=ORIGIN_COUNTRIES,
                    dataset: str = ARRIVALS_DATASET) -> DataFrame:
    """Staged arrivals joined to both lookups and limited to the scope.

    The scope filters run on the lookups before the joins, which shrinks the
    broadcast tables; repeated ``cicid`` values are still all present.
    """
    return join_scope(staged, scope_lookups(origins, airports, country, names), dataset)


#: Source column that each derived gold column is computed from.
DERIVED_FROM = {
    "year": "i94yr", "month": "i94mon", "origin_country_name": "i94cit", "origin_country_code": "i94cit",
    "arrival_country": "i94port", "arrival_country_name": "i94port", "arrival_state_code": "i94port",
    "arrival_city_name": "i94port", "file_id": "input_file", "birth_year": "biryear",
}


def enriched_arrivals(staged: DataFrame, origins: DataFrame, airports: DataFrame,
                      how: str = "left") -> DataFrame:
    """Staged arrivals beside their origin and airport geography, without scope.

    ``how="left"`` keeps arrivals whose origin or port is unknown (the geography
    is then NULL); ``how="inner"`` keeps only rows matching both lookups.
    """
    o = save_table(origins.select(
        F.col("sas_code"), canonical_upper("canon_country_name").alias("origin_country_name"),
        canonical_upper("country_code2").alias("origin_country_code")), "origins")
    a = save_table(airports.select(
        F.col("canon_iata_code").alias("_port"), F.col("country_code2").alias("arrival_country"),
        canonical_upper("country_name").alias("arrival_country_name"),
        F.col("state_code").alias("arrival_state_code"), F.col("city_name").alias("arrival_city_name")), "airports")
    joined = (staged.join(o, staged["i94cit"] == o["sas_code"], how)
              .join(a, staged["i94port"] == a["_port"], how))
    return joined.drop("sas_code", "_port")


def all_arrivals(staged: DataFrame, origins: DataFrame, airports: DataFrame) -> DataFrame:
    """One row per ``cicid`` with the gold columns, whatever its origin and port; unknown geography is NULL."""
    enriched = enriched_arrivals(staged, origins, airports).withColumn("file_id", file_id(ARRIVALS_DATASET, "input_file"))
    return keep_first_wide(enriched, "cicid", survivor_order()).select(*GOLD_ARRIVAL_COLUMNS)


def attach_lineage(df: DataFrame, files: DataFrame, how: str = "left") -> DataFrame:
    """Replace ``input_file`` by the ``file_id`` of a file log (left keeps unknown files)."""
    ids = save_table(files.select("input_file", "file_id").distinct(), "file-ids")
    return df.join(ids, "input_file", how).drop("input_file")


def survivor_order(columns: list[str] | None = None, city_nulls_first: bool = False):
    """Sort order of the rows of one ``cicid``; the first one survives.

    A row with an arrival city wins over one without, unless
    ``city_nulls_first``, which restores the plain ascending sort that puts the
    row without a city first.

    With ``columns``, the tie-break stops after the last source column those
    depend on. Rows still tied then agree on every column asked for, so the
    survivor's values are those of the full order, while the shuffle carries
    and the scan reads only the columns needed.
    """
    tie = TIE_BREAK
    if columns is not None:
        needed = {DERIVED_FROM.get(c, c) for c in columns}
        last = max((i for i, c in enumerate(TIE_BREAK) if c in needed), default=-1)
        tie = TIE_BREAK[:last + 1]
    order = [asc_nulls_last(c) for c in SURVIVOR_ORDER + tie]
    if city_nulls_first:
        order[0] = F.col(SURVIVOR_ORDER[0]).asc_nulls_first()
    return order


def gold_arrivals(staged: DataFrame, origins: DataFrame, airports: DataFrame,
                  columns: list[str] | None = None, city_nulls_first: bool = False, **scope) -> DataFrame:
    """One gold row per ``cicid``: the first by arrival city (NULLs last), file, port.

    ``columns`` limits the output (and the work) to the gold columns a report needs.
    """
    scoped = scoped_arrivals(staged, origins, airports, **scope)
    order = survivor_order(columns, city_nulls_first)
    if columns is None:
        return keep_first_wide(scoped, "cicid", order).select(*GOLD_ARRIVAL_COLUMNS)
    return keep_first(scoped, ["cicid"], order).select(*columns)


def gold_temperatures(staged: DataFrame, dataset: str = TEMPERATURES_DATASET) -> DataFrame:
    """Staged readings with the file's lineage id in place of its path."""
    return staged.withColumn("file_id", file_id(dataset, "input_file")).select(*GOLD_TEMPERATURE_COLUMNS)


def file_log(df: DataFrame, dataset: str) -> DataFrame:
    """One row per distinct non-NULL ``input_file``, with its dataset, id and base name."""
    files = df.select("input_file").where(F.col("input_file").isNotNull()).distinct()
    return files.select("input_file", F.lit(dataset).alias("dataset"),
                        file_id(dataset, "input_file").alias("file_id"),
                        file_basename("input_file").alias("file_name")).select(*FILE_LOG_COLUMNS)


def load_log(files: DataFrame, load_ts: dt.datetime, reason: str = "initial") -> DataFrame:
    """One load event per file id: the load time and why the files were loaded."""
    return (files.select("file_id").distinct()
            .select("file_id", utc_timestamp(utc_hour(load_ts)).alias("loaded_at"),
                    F.lit(reason).alias("reason")).select(*LOAD_LOG_COLUMNS))


def lake_paths(lake_root: str, dataset: str) -> dict[str, str]:
    """Folders of a dataset's data, file log and load log."""
    base = f"{lake_root.rstrip('/')}/{dataset}"
    return {"data": f"{base}/data", "files": f"{base}/controls/files",
            "loads": f"{base}/controls/loads"}


def utc_hour(load_ts: dt.datetime) -> dt.datetime:
    """A load time as a naive UTC datetime."""
    if load_ts.tzinfo is not None:
        load_ts = load_ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return load_ts


def new_load_id() -> str:
    """An id for one load; ids of later loads sort after earlier ones."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def write_file_log(files: DataFrame, lake_root: str, dataset: str, load_ts: dt.datetime,
                   mode: str = "append", load_id: str | None = None) -> DataFrame:
    """Write a load's file log under its load hour; returns the rows written.

    A load without any named file gets one row of NULLs, so that it can be committed too.
    """
    spark, path, load_id = files.sparkSession, lake_paths(lake_root, dataset)["files"], load_id or new_load_id()
    load_ts = utc_hour(load_ts)
    sink_load_partition(files.withColumn("load_id", F.lit(load_id)), path, load_ts, mode)
    written = read_load(spark, path, load_ts, load_id, FILE_LOG_COLUMNS)
    if written.isEmpty():
        blank = spark.range(1).select(*[F.lit(None).cast("string").alias(c) for c in FILE_LOG_COLUMNS],
                                      F.lit(load_id).alias("load_id"))
        sink_load_partition(blank, path, load_ts, "append")
        written = read_load(spark, path, load_ts, load_id, FILE_LOG_COLUMNS)
    return written


def write_load_log(files: DataFrame, lake_root: str, dataset: str, load_ts: dt.datetime, reason: str = "initial",
                   load_id: str | None = None, source: str | None = None) -> DataFrame:
    """Append one row per file to the load log, which commits the load; returns the rows written.

    ``source`` names the stream batch that the load came from.
    """
    path, load_id, load_ts = lake_paths(lake_root, dataset)["loads"], load_id or new_load_id(), utc_hour(load_ts)
    log = load_log(files, load_ts, reason).withColumns(
        {"load_id": F.lit(load_id), "source": F.lit(source).cast("string")})
    sink_load_partition(log, path, load_ts, "append")
    return read_load(files.sparkSession, path, load_ts, load_id, LOAD_LOG_COLUMNS)


def write_load(data: DataFrame, files: DataFrame, lake_root: str, dataset: str,
               load_ts: dt.datetime, mode: str = "append", reason: str = "initial",
               source: str | None = None) -> str:
    """Write a batch, its file log and, last, its load log under one load hour; returns the load's id.

    Every row carries the id. Readers trust only ids in the load log, so rows of a load
    that stopped halfway never count, also when it is retried within the hour.
    ``overwrite`` replaces this load hour of the data and file log; the load log only grows.
    Rows are counted on their way to the files; a load that then holds another number is an error
    and isn't committed.
    """
    load_ts, load_id, sent = utc_hour(load_ts), new_load_id(), Observation()
    path = lake_paths(lake_root, dataset)["data"]
    counted = data.withColumn("load_id", F.lit(load_id)).observe(sent, F.count(F.lit(1)).alias("rows"))
    sink_load_partition(counted, path, load_ts, mode)
    held = read_load(data.sparkSession, path, load_ts, load_id, ["load_id"]).count()
    if held != sent.get["rows"]:
        raise RuntimeError(f"load {load_id} of {dataset} holds {held} rows, not {sent.get['rows']}")
    written = write_file_log(files, lake_root, dataset, load_ts, mode, load_id)
    write_load_log(written, lake_root, dataset, load_ts, reason, load_id, source)
    return load_id


def read_load(spark: SparkSession, path: str, load_ts: dt.datetime, load_id: str, columns: list[str]) -> DataFrame:
    """Rows one load wrote; the partition filter prunes every other hour."""
    load_ts = utc_hour(load_ts)
    df = spark.read.option("basePath", path).parquet(path)
    cond = F.col("load_id") == load_id
    for col, value in zip(LOAD_PARTITION_COLUMNS, (load_ts.year, load_ts.month, load_ts.day, load_ts.hour)):
        cond = cond & (F.col(col).cast("int") == F.lit(value))
    return df.where(cond).select(*columns)


def _table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("basePath", path).parquet(path)


def is_loaded(spark: SparkSession, lake_root: str, dataset: str, source: str) -> bool:
    """Whether a load from this stream batch is in the load log."""
    try:
        loads = _table(spark, lake_paths(lake_root, dataset)["loads"])
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return not loads.where(F.col("source") == source).isEmpty()


def counted_loads(spark: SparkSession, lake_root: str, dataset: str) -> DataFrame:
    """Id and load hour of every load in the load log; of a month that was loaded again, only its latest load."""
    covers = F.when(F.col("source").startswith(MONTH_SOURCE), F.col("source")).otherwise(F.col("load_id"))
    return (_table(spark, lake_paths(lake_root, dataset)["loads"]).groupBy(covers.alias("covers"))
            .agg(F.max(F.struct("load_id", *LOAD_PARTITION_COLUMNS)).alias("load")).select("load.*"))


def without_withdrawn(spark: SparkSession, lake_root: str, dataset: str, rows: DataFrame) -> DataFrame:
    """``rows`` without those of files that were withdrawn after the rows were loaded."""
    log = _table(spark, lake_paths(lake_root, dataset)["loads"]).where(F.col("reason") == WITHDRAWN)
    gone = log.groupBy(F.col("file_id").alias("_file")).agg(F.max("load_id").alias("_until"))
    return rows.join(F.broadcast(gone), (F.col("file_id") == F.col("_file")) & (F.col("load_id") < F.col("_until")), "left_anti")


def stored_rows(spark: SparkSession, lake_root: str, dataset: str) -> DataFrame:
    """All rows that loads have written, whether they count or not."""
    return _table(spark, lake_paths(lake_root, dataset)["data"])


def read_committed(spark: SparkSession, lake_root: str, dataset: str) -> DataFrame:
    """A dataset's rows from all loads that count, without withdrawn files.

    The join is on the load hour and id, one row per load, whose hours Spark can use to prune data folders.
    """
    done = F.broadcast(counted_loads(spark, lake_root, dataset))
    rows = stored_rows(spark, lake_root, dataset).join(done, [*LOAD_PARTITION_COLUMNS, "load_id"], "left_semi")
    return without_withdrawn(spark, lake_root, dataset, rows)


def live_files(spark: SparkSession, lake_root: str, dataset: str) -> DataFrame:
    """``file_id`` and ``load_id`` of committed loads whose load hour wasn't overwritten since."""
    paths = lake_paths(lake_root, dataset)
    done = _table(spark, paths["loads"]).select("load_id").distinct()
    return _table(spark, paths["files"]).select("file_id", "load_id").join(done, "load_id", "left_semi")


def temperature_gold(spark: SparkSession, lake_root: str) -> DataFrame:
    """Current gold temperatures of a lake; a file loaded again counts with its latest load only."""
    files = live_files(spark, lake_root, TEMPERATURES_DATASET)
    latest = files.groupBy("file_id").agg(F.max("load_id").alias("latest"))
    replaced = files.join(latest, "file_id").where(F.col("load_id") < F.col("latest")).drop("latest")
    return (read_committed(spark, lake_root, TEMPERATURES_DATASET)
            .join(replaced, ["file_id", "load_id"], "left_anti").select(*GOLD_TEMPERATURE_COLUMNS))


def load_gold_arrivals(spark: SparkSession, staged: DataFrame, origins: DataFrame,
                       airports: DataFrame, lake_root: str, load_ts: dt.datetime,
                       mode: str = "append", reason: str = "initial", source: str | None = None) -> DataFrame:
    """Build and load gold arrivals with their file and load logs; returns the loaded rows."""
    best = keep_first_wide(scoped_arrivals(staged, origins, airports), "cicid", survivor_order())
    load_id = write_load(best.select(*STORED_ARRIVAL_COLUMNS), file_log(staged, ARRIVALS_DATASET), lake_root,
                         ARRIVALS_DATASET, load_ts, mode, reason, source)
    return read_load(spark, lake_paths(lake_root, ARRIVALS_DATASET)["data"], load_ts, load_id, GOLD_ARRIVAL_COLUMNS)


def load_gold_temperatures(spark: SparkSession, staged: DataFrame, lake_root: str,
                           load_ts: dt.datetime, mode: str = "append",
                           reason: str = "initial") -> DataFrame:
    """Build and load gold temperatures with their file and load logs; returns the loaded rows."""
    load_id = write_load(gold_temperatures(staged), file_log(staged, TEMPERATURES_DATASET), lake_root,
                         TEMPERATURES_DATASET, load_ts, mode, reason)
    return read_load(spark, lake_paths(lake_root, TEMPERATURES_DATASET)["data"], load_ts, load_id,
                     GOLD_TEMPERATURE_COLUMNS)


# DuckDB statements for the gold tables over the raw tables.
def _gold_sql():
    from tripclimate.plans.lookups import AIRPORT_LOOKUP_SQL, EXTENDED_AIRPORT_LOOKUP_SQL, ORIGIN_LOOKUP_SQL
    from tripclimate.plans.staging import STAGED_ARRIVALS_SQL, STAGED_TEMPERATURES_SQL

    names = ", ".join(f"'{n}'" for n in ORIGIN_COUNTRIES)
    gold_cols = ", ".join(f'"{c}"' for c in GOLD_ARRIVAL_COLUMNS)
    order = ", ".join(f'"{c}" ASC NULLS LAST' for c in SURVIVOR_ORDER + TIE_BREAK)
    scoped = f"""
WITH staged AS ({STAGED_ARRIVALS_SQL}),
origins AS ({ORIGIN_LOOKUP_SQL}),
airports AS ({AIRPORT_LOOKUP_SQL})
SELECT s.*, md5('{ARRIVALS_DATASET}:' || s.input_file) AS file_id,
       upper(o.canon_country_name) AS origin_country_name,
       upper(o.country_code2) AS origin_country_code,
       a.country_code2 AS arrival_country, upper(a.country_name) AS arrival_country_name,
       a.state_code AS arrival_state_code, a.city_name AS arrival_city_name
FROM staged s
JOIN origins o ON s.i94cit = o.sas_code
JOIN airports a ON s.i94port = a.canon_iata_code
WHERE a.country_code2 = '{ARRIVAL_COUNTRY}' AND o.canon_country_name IN ({names})
"""
    gold = f"""
WITH scoped AS ({scoped}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cicid ORDER BY {order}) AS rn
  FROM scoped
)
SELECT {gold_cols} FROM ranked WHERE rn = 1
"""
    temps = f"""
WITH staged AS ({STAGED_TEMPERATURES_SQL})
SELECT id, dt, average_temp, average_temp_uncertainty, state_name, "timestamp", year, month,
       country_name, canon_country_name, md5('{TEMPERATURES_DATASET}:' || input_file) AS file_id
FROM staged
"""
    everything = gold.replace(scoped, scoped[:scoped.index("WHERE a.country_code2")].replace("\nJOIN", "\nLEFT JOIN"))
    month = gold.replace("FROM arrivals\n", "FROM arrivals WHERE i94yr = 2016 AND i94mon = 4\n")
    recovered = f"""
WITH gold AS ({gold}), extended AS ({gold.replace(AIRPORT_LOOKUP_SQL, EXTENDED_AIRPORT_LOOKUP_SQL)})
SELECT * FROM extended WHERE cicid NOT IN (SELECT cicid FROM gold)
"""
    return scoped, gold, temps, everything, month, recovered


(SCOPED_ARRIVALS_SQL, GOLD_ARRIVALS_SQL, GOLD_TEMPERATURES_SQL, ALL_ARRIVALS_SQL, APRIL_2016_ARRIVALS_SQL,
 RECOVERED_ARRIVALS_SQL) = _gold_sql()

ARRIVAL_FILE_LOG_SQL = f"""
SELECT DISTINCT source_file AS input_file, '{ARRIVALS_DATASET}' AS dataset,
       md5('{ARRIVALS_DATASET}:' || source_file) AS file_id,
       regexp_extract(source_file, '[^/]*$') AS file_name
FROM arrivals WHERE source_file IS NOT NULL
"""

def _temperature_file_log_sql():
    from tripclimate.plans.staging import STAGED_TEMPERATURES_SQL
    return f"""
WITH staged AS ({STAGED_TEMPERATURES_SQL})
SELECT DISTINCT input_file, '{TEMPERATURES_DATASET}' AS dataset,
       md5('{TEMPERATURES_DATASET}:' || input_file) AS file_id,
       regexp_extract(input_file, '[^/]*$') AS file_name
FROM staged WHERE input_file IS NOT NULL
"""


TEMPERATURE_FILE_LOG_SQL = _temperature_file_log_sql()
