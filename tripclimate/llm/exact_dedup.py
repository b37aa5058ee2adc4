"""Exact de-duplication with keyed streaming state that never expires.

Each delivery of documents passes through a streaming aggregation keyed by the digest of
the text. The state store (RocksDB, on the executors' disks, saved with the stream's
checkpoint) keeps per digest the number of documents, the identifier that stays and where
its content is stored. A later delivery with the same ``state_dir`` meets all earlier ones.
Where a digest has more than one document, the full texts are compared; texts of earlier
deliveries are read again where they are stored.

Below ``state_dir``: ``deliveries`` (digests, ids and places of each attempt to deliver), ``log``
(one row per attempt, with a name drawn from the delivered ids and digests), ``stream`` (the state)
and ``clashes`` (digests that stand for several texts). Only the first logged attempt of a name
counts, so a delivery that is repeated, after a failure or by mistake, changes nothing. One
delivery runs at a time, and one that failed is repeated before the next.

Only DataFrame and Structured Streaming functions run.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripclimate.llm.tables import save, with_locator, without_rows
from tripclimate.session import fresh_dir

#: Hits are looked up through this many digest buckets, a table small enough to broadcast at any input size.
HIT_BUCKETS = 1 << 17

STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "100",
    # one store per shuffle partition: don't reserve much memory or disk space ahead for each
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "2",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # a delivery is one batch: give the memory of each store back as soon as it is saved
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def sha256_digest(text: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the UTF-8 text."""
    return F.sha2(text, 256)


def log_attempt(spark: SparkSession, delivery: DataFrame, attempt: str, state_dir: str) -> DataFrame:
    """Log ``attempt`` under the name of what it delivers; return the attempts that count, one per name.

    Columns: ``name``, ``attempt`` (the first of that name) and ``latest``.
    """
    row = F.xxhash64("id", "digest").cast("decimal(38,0)")
    name = F.concat_ws("/", F.count("*"), F.sum(row), F.sum(F.hash("digest", "id").cast("long")))
    (delivery.agg(name.alias("name")).withColumn("attempt", F.lit(attempt))
     .write.mode("append").parquet(f"{state_dir}/log"))
    return (spark.read.schema("name string, attempt string").parquet(f"{state_dir}/log")
            .groupBy("name").agg(F.min("attempt").alias("attempt"), F.max("attempt").alias("latest")))


def update_state(spark: SparkSession, state_dir: str, log: DataFrame) -> DataFrame:
    """Stream new digest tables below ``<state_dir>/deliveries`` into the state and return all of it.

    A digest table holds ``digest``, ``id``, ``attempt`` and ``locator``; attempts that ``log`` doesn't
    list are passed over. The result has one row per digest ever seen: ``digest``, ``stays`` (the
    greatest id, attempt and locator), ``first`` (attempt and locator that brought it) and ``n``.
    """
    before = {key: spark.conf.get(key, None) for key in STATE_CONF}
    for key, value in STATE_CONF.items():
        spark.conf.set(key, value)
    try:
        deliveries = f"{state_dir}/deliveries/*"
        stream = spark.readStream.schema(spark.read.parquet(deliveries).schema).parquet(deliveries)
        (stream.join(log.select("attempt"), "attempt", "left_semi").groupBy("digest")
         .agg(F.max(F.struct("id", "attempt", "locator")).alias("stays"),
              F.min(F.struct("attempt", "locator")).alias("first"), F.count("*").alias("n"))
         .writeStream.format("noop").outputMode("update").option("checkpointLocation", f"{state_dir}/stream")
         .trigger(availableNow=True).start().awaitTermination())
        state = spark.read.format("statestore").load(f"{state_dir}/stream")
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    buffers = zip(state.schema["value"].dataType.names, ("stays", "first", "n"))
    return state.select(F.col("key.digest").alias("digest"), *[F.col(f"value.`{b}`").alias(c) for b, c in buffers])


def stored_texts(spark: SparkSession, places: DataFrame, text_col: str) -> DataFrame:
    """``places`` with the ``text`` found at each ``locator``; reads only files that hold one."""
    places = save(spark, places, "places")
    files = [row.file for row in places.select("locator.file").distinct().toLocalIterator()]
    if not files:
        return places.withColumn("text", F.lit(""))
    texts = spark.read.schema(f"`{text_col}` string").parquet(*files).select(
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias("locator"))
    return places.join(texts, "locator")


def shared_digests(located: DataFrame, state: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Digests that stand for two or more different texts, found by comparing full texts of hits.

    Copies collapse where they are read, before the texts are shuffled. Only texts in a digest
    bucket with a hit are looked at; the bucket table never has more than ``HIT_BUCKETS`` rows.
    ``earlier`` adds ``digest`` and ``text`` of hits on earlier deliveries.
    """
    def bucket(digest: Column) -> Column:
        return F.pmod(F.xxhash64(digest), F.lit(HIT_BUCKETS)).cast("int")

    buckets = state.where(F.col("n") > 1).select(bucket(F.col("digest")).alias("bucket")).distinct()
    texts = located.select("digest", "text", bucket(F.col("digest")).alias("bucket"))
    texts = texts.join(F.broadcast(buckets), "bucket").select("digest", "text")
    if earlier is not None:
        texts = texts.unionByName(earlier)
    return texts.distinct().groupBy("digest").count().where(F.col("count") > 1).select("digest")


def match_copies(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 digest=sha256_digest, state_dir: str | None = None) -> tuple[DataFrame, DataFrame, str]:
    """``(matches, located documents, locator column)``; matches have one row per row of ``docs``.

    Columns of the matches: ``id``, ``locator``, ``digest``, ``stays`` (id and locator of the
    row that stays), ``n`` (size of the group). Of equal texts the row with the greatest id
    stays; among repeated ids, the last stored. Nulls: a null text equals an empty one, a
    null id sorts below all others. An empty table gives no matches. ``state_dir`` continues
    an earlier state, so that documents of earlier deliveries count; without it, a new one is made.
    The files of earlier deliveries must still be where they were, with texts in ``text_col``.
    """
    stored, name = with_locator(spark, docs)
    located = stored.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.col(id_col).alias("id"),
                            F.col(name).alias("locator"))
    located = located.withColumn("digest", digest(F.col("text")))
    state_dir = (state_dir or fresh_dir(spark, "dedup-state")).rstrip("/")
    attempt = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    path = f"{state_dir}/deliveries/{attempt}"
    located.select("digest", "id", F.lit(attempt).alias("attempt"), "locator").write.parquet(path)
    delivery = spark.read.parquet(path)
    log = log_attempt(spark, delivery, attempt, state_dir)
    state = update_state(spark, state_dir, log)

    counts = log.where(F.col("latest") == attempt).first().attempt
    document = F.struct("id", F.lit(counts).alias("attempt"), "locator").alias("document")
    delivery, located = delivery.select("digest", document), located.select("digest", "text", document)
    if counts != attempt:  # a repeated delivery: its rows may be stored elsewhere now
        own = delivery.groupBy("digest").agg(F.max("document").alias("own"))
        state = state.join(own, "digest").withColumn(
            "stays", F.when(F.col("stays.attempt") == counts, F.col("own")).otherwise(F.col("stays"))).drop("own")
    earlier = None
    if not log.where(F.col("attempt") < counts).isEmpty():
        hits = state.where(F.col("first.attempt") < counts).join(delivery, "digest", "left_semi")
        earlier = stored_texts(spark, hits.select("digest", "first.locator"), text_col).select("digest", "text")
    shared_digests(located, state, earlier).write.parquet(f"{state_dir}/clashes/{attempt}")
    shared = spark.read.schema("digest string").parquet(f"{state_dir}/clashes/*").distinct()
    matches = delivery.join(state.drop("first"), "digest")
    if not shared.isEmpty():
        others = (spark.read.parquet(f"{state_dir}/deliveries/*").join(shared, "digest", "left_semi")
                  .join(log.where(F.col("attempt") != counts).select("attempt"), "attempt", "left_semi"))
        others = stored_texts(spark, others, text_col).select("digest", "text", F.struct("id", "attempt", "locator").alias("document"))
        rows = located.join(shared, "digest")
        groups = (rows.unionByName(others).groupBy("digest", "text")
                  .agg(F.max("document").alias("stays"), F.count("*").alias("n")))
        matches = matches.join(shared, "digest", "left_anti").unionByName(
            rows.join(groups, ["digest", "text"]).drop("text"))
    return matches.select("document.id", "document.locator", "digest", "stays", "n"), stored, name


def keep_last(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              **options) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns (see :func:`match_copies`)."""
    matches, stored, name = match_copies(spark, docs, id_col, text_col, **options)
    dropped = matches.where(F.col("locator") != F.col("stays.locator")).select(F.col("locator").alias(name))
    return without_rows(spark, stored, name, dropped)
