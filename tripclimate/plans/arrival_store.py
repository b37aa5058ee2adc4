"""The gold table of arrivals that loads, reloads, upserts and withdrawals share.

Every change is a load: rows under a load id, committed by the load log. Which row stands for a
record follows from the loads alone:

- a month loaded again counts with its latest load;
- rows of withdrawn files don't count until the files are loaded again;
- an upsert replaces what earlier loads say about its records;
- among the rows left, the survivor rule of :mod:`tripclimate.plans.gold` decides.

Compaction stores the standing rows once per record, in files sorted by ``cicid``, with an index of
each file's range of ids. Later loads are merged on read, for the ids that they touch. The next
compaction rewrites only files that hold such ids. It becomes visible by one row in a version log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripclimate.operators.tables import keep_first, keep_first_wide, save_table
from tripclimate.plans import gold, maintenance
from tripclimate.plans.gold import ARRIVALS_DATASET, STORED_ARRIVAL_COLUMNS
from tripclimate.schemas import GOLD_ARRIVAL_COLUMNS

#: Names the loads whose rows replace all earlier rows of their records.
REPLACES = "replaces records"
STORED = [*STORED_ARRIVAL_COLUMNS, "load_id"]


def _root(lake_root: str) -> str:
    return f"{lake_root.rstrip('/')}/{ARRIVALS_DATASET}/compacted"


def file_index(spark: SparkSession, lake_root: str) -> DataFrame | None:
    """The files of the compacted table with their lowest and highest ``cicid``, or None before the first compaction."""
    version = maintenance.current_version(spark, _root(lake_root))
    return None if version is None else maintenance.read_version(spark, _root(lake_root), version)


def _read_files(spark: SparkSession, lake_root: str, files: list[str]) -> DataFrame:
    rows = gold.stored_rows(spark, lake_root, ARRIVALS_DATASET).select(*STORED)
    if not files:
        return rows.limit(0)
    return spark.read.schema(rows.schema).parquet(*[f"{_root(lake_root)}/rows/{f}" for f in files])


def compacted_rows(spark: SparkSession, lake_root: str) -> DataFrame | None:
    """All rows that the compacted table stores, or None before the first compaction."""
    index = file_index(spark, lake_root)
    return None if index is None else _read_files(spark, lake_root, [r.file for r in index.select("file").collect()])


def has_replacements(spark: SparkSession, lake_root: str) -> bool:
    """Whether an upsert or a withdrawal has changed what earlier loads gave."""
    loads = spark.read.parquet(gold.lake_paths(lake_root, ARRIVALS_DATASET)["loads"])
    return not loads.where((F.col("source") == REPLACES) | (F.col("reason") == gold.WITHDRAWN)).isEmpty()


def best_rows(spark: SparkSession, lake_root: str, rows: DataFrame) -> DataFrame:
    """One row per record: of its latest upsert and the loads since, the first by the survivor rule."""
    loads = spark.read.parquet(gold.lake_paths(lake_root, ARRIVALS_DATASET)["loads"])
    upserts = loads.where(F.col("source") == REPLACES).select(F.col("load_id").alias("_upsert")).distinct()
    if not upserts.isEmpty():
        latest = F.max("_upsert").over(Window.partitionBy("cicid"))
        rows = (rows.join(F.broadcast(upserts), F.col("load_id") == F.col("_upsert"), "left").withColumn("_latest", latest)
                .where(F.col("_latest").isNull() | (F.col("load_id") >= F.col("_latest"))).drop("_upsert", "_latest"))
    return keep_first(rows, ["cicid"], gold.survivor_order())


def _same_id(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    ids = ids.select(F.col("cicid").alias("_cicid"))
    return rows.join(ids, F.col("cicid").eqNullSafe(F.col("_cicid")), how)


def changes(spark: SparkSession, lake_root: str, compacted: DataFrame) -> tuple[DataFrame, DataFrame] | None:
    """Ids that loads touched since the last compaction, and the rows that now stand for them; None if there are none."""
    version = maintenance.current_version(spark, _root(lake_root))
    merged = F.broadcast(spark.read.parquet(f"{_root(lake_root)}/merged/version={version}"))
    live = F.broadcast(gold.live_files(spark, lake_root, ARRIVALS_DATASET).select("load_id").distinct())
    committed = gold.read_committed(spark, lake_root, ARRIVALS_DATASET).select(*STORED)
    newer = committed.join(merged, "load_id", "left_anti")
    standing = gold.without_withdrawn(spark, lake_root, ARRIVALS_DATASET, compacted.join(
        F.broadcast(gold.counted_loads(spark, lake_root, ARRIVALS_DATASET).select("load_id")), "load_id", "left_semi")
        .join(live, "load_id", "left_semi"))
    # rows whose load or file no longer counts had displaced others, which the loads still hold
    fallen = save_table(_same_id(compacted.select("cicid"), standing, "left_anti"), "fallen-records")
    ids = save_table(newer.select("cicid").unionByName(fallen).distinct(), "touched-records")
    if ids.isEmpty():
        return None
    rows = _same_id(standing.select(*STORED), ids, "left_semi").unionByName(newer)
    if not fallen.isEmpty():
        rows = rows.unionByName(_same_id(committed.join(merged, "load_id", "left_semi"), fallen, "left_semi"))
    return ids, best_rows(spark, lake_root, rows)


def arrival_rows(spark: SparkSession, lake_root: str) -> DataFrame:
    """The standing row of every record, with its file and load. Only records in loads since the compaction are ranked."""
    compacted = compacted_rows(spark, lake_root)
    if compacted is None:
        return best_rows(spark, lake_root, gold.read_committed(spark, lake_root, ARRIVALS_DATASET).select(*STORED))
    changed = changes(spark, lake_root, compacted)
    return compacted if changed is None else _same_id(compacted, changed[0], "left_anti").unionByName(changed[1])


def arrival_gold(spark: SparkSession, lake_root: str) -> DataFrame:
    """Current gold arrivals of a lake, one row per record over all its loads."""
    return arrival_rows(spark, lake_root).select(*GOLD_ARRIVAL_COLUMNS)


def record_ids(spark: SparkSession, lake_root: str) -> DataFrame:
    """The ``cicid`` of every record in current gold. Before the first compaction these are all ids that count, unranked."""
    if file_index(spark, lake_root) is None:
        return gold.read_committed(spark, lake_root, ARRIVALS_DATASET).select("cicid").distinct()
    return arrival_rows(spark, lake_root).select("cicid")


def compact(spark: SparkSession, lake_root: str) -> DataFrame:
    """Store the standing row of every record once; returns all stored rows.

    Files without a changed record stay as they are. Logs and loads stay too, and readers see either
    the state before or the one after. Compacting again changes nothing.
    """
    loads = save_table(gold.counted_loads(spark, lake_root, ARRIVALS_DATASET).select("load_id"), "merged-loads")
    root, version, kept = _root(lake_root), gold.new_load_id(), []
    index = file_index(spark, lake_root)
    if index is None:  # dealt by ranges first, all rows of a record meet where they are ranked and stored
        rows = best_rows(spark, lake_root, gold.read_committed(spark, lake_root, ARRIVALS_DATASET).select(*STORED).repartitionByRange("cicid"))
    else:
        changed = changes(spark, lake_root, compacted_rows(spark, lake_root))
        if changed is None:
            return compacted_rows(spark, lake_root).select(*GOLD_ARRIVAL_COLUMNS)
        ids, rows = changed
        span = ids.agg(F.min("cicid").alias("low"), F.max("cicid").alias("high"), F.count_if(F.col("cicid").isNull()).alias("n")).first()
        files = index.select("file", ((F.col("high") >= span.low) & (F.col("low") <= span.high) | F.lit(span.n > 0)).alias("near")).collect()
        near = [r.file for r in files if r.near]
        held = _read_files(spark, lake_root, near).select("cicid", F.concat_ws(
            "/", F.element_at(F.split("_metadata.file_path", "/"), -2), "_metadata.file_name").alias("file"))
        hit = {r.file for r in _same_id(held, ids, "left_semi").select("file").distinct().collect()}
        kept = [r.file for r in files if r.file not in hit]
        rows = _same_id(_read_files(spark, lake_root, sorted(hit)), ids, "left_anti").unionByName(rows).repartitionByRange("cicid")
    path = f"{root}/rows/{version}"
    rows.sortWithinPartitions("cicid").write.parquet(path)
    new = (spark.read.parquet(path).groupBy(F.concat(F.lit(f"{version}/"), F.col("_metadata.file_name")).alias("file"))
           .agg(F.min("cicid").alias("low"), F.max("cicid").alias("high"), F.count("*").alias("rows")))
    loads.write.parquet(f"{root}/merged/version={version}")
    if index is not None:
        new = new.unionByName(index.where(F.col("file").isin(kept)))
    maintenance.write_version(new.coalesce(1), root, version)
    return compacted_rows(spark, lake_root).select(*GOLD_ARRIVAL_COLUMNS)


def upsert(spark: SparkSession, lake_root: str, batch: DataFrame, files: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """Merge reloaded rows, which replace earlier ones of the same records; returns current gold.

    ``files`` lists every file of the reload, also those without a row in ``batch``.
    """
    gold.write_load(batch.select(*STORED_ARRIVAL_COLUMNS), files, lake_root, ARRIVALS_DATASET, load_ts,
                    reason="reload", source=REPLACES)
    return compact(spark, lake_root)


def withdraw_files(spark: SparkSession, lake_root: str, staged: DataFrame, origins: DataFrame, airports: DataFrame,
                   faulty: Column, load_ts: dt.datetime) -> DataFrame:
    """Take the files for which ``faulty`` holds out of gold; returns what happened to each record that they had given.

    ``staged`` holds the arrivals of all files. Records that other files have too are ``replaced``
    by the best row there; the rest is ``removed``.
    """
    faulty = F.coalesce(faulty, F.lit(False))
    lost = save_table(arrival_rows(spark, lake_root).where(faulty).select("cicid"), "withdrawn-records")
    if lost.isEmpty():
        return lost.select("cicid", F.lit("").alias("change"), F.lit("").alias("i94port"), F.lit("").alias("input_file"))
    others = _same_id(staged.where(~faulty), lost, "left_semi")
    best = keep_first_wide(gold.scoped_arrivals(others, origins, airports), "cicid", gold.survivor_order())
    best = save_table(best.select(*STORED_ARRIVAL_COLUMNS), "restored-records")
    gold.write_load(best, gold.file_log(staged.where(faulty), ARRIVALS_DATASET), lake_root, ARRIVALS_DATASET, load_ts,
                    reason=gold.WITHDRAWN)
    found = best.select(F.col("cicid").alias("_cicid"), "i94port", "input_file", F.lit("replaced").alias("change"))
    return lost.join(found, F.col("cicid").eqNullSafe(F.col("_cicid")), "left").select(
        "cicid", F.coalesce("change", F.lit("removed")).alias("change"), "i94port", "input_file")


def add_missing_arrivals(spark: SparkSession, staged: DataFrame, origins: DataFrame, airports: DataFrame,
                         lake_root: str, load_ts: dt.datetime) -> DataFrame:
    """Load the records that reach ``airports`` and that a lake's gold lacks; returns them."""
    best = keep_first_wide(gold.scoped_arrivals(staged, origins, airports), "cicid", gold.survivor_order())
    missing = save_table(_same_id(best, record_ids(spark, lake_root), "left_anti"), "missing-arrivals")
    gold.write_load(missing.select(*STORED_ARRIVAL_COLUMNS), gold.file_log(missing, ARRIVALS_DATASET), lake_root,
                    ARRIVALS_DATASET, load_ts, reason="reload")
    return missing.select(*GOLD_ARRIVAL_COLUMNS)


def _withdrawn_sql():
    kept = gold.GOLD_ARRIVALS_SQL.replace("FROM arrivals\n", "FROM arrivals WHERE NOT contains(source_file, '/2016/07/')\n")
    with_file = [sql.replace('SELECT "cicid"', 'SELECT input_file, "cicid"') for sql in (gold.GOLD_ARRIVALS_SQL, kept)]
    return f"""
WITH before AS ({with_file[0]}), later AS ({with_file[1]})
SELECT b.cicid, CASE WHEN l.cicid IS NULL THEN 'removed' ELSE 'replaced' END AS change, l.i94port, l.input_file
FROM before b LEFT JOIN later l USING (cicid) WHERE contains(b.input_file, '/2016/07/')
"""


#: What happens to the records of the files of July 2016 when these are withdrawn.
WITHDRAWN_ARRIVALS_SQL = _withdrawn_sql()
