"""Generic table operators shared by the lookups, pipelines and audits.

All of them are compositions of DataFrame operations, so Catalyst sees through
them: filters written after a join are pushed below it, projections prune the
scan, and the top-1-per-key filter becomes a partial limit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripclimate.session import fresh_dir

#: Repeated keys that are sent to every task at most; with more of them, all rows are ranked.
REPEATED_KEYS = 1 << 22


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; names that are absent (such as an index ``_c0``) are ignored."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def exclude_sentinel(df: DataFrame, col: str, value) -> DataFrame:
    """Drop rows whose ``col`` equals ``value``; NULLs are dropped too."""
    return df.where(F.col(col) != F.lit(value))


def filter_after_year(df: DataFrame, start_year: int, col: str = "year") -> DataFrame:
    """Keep rows with ``col > start_year`` (strictly); NULL years drop."""
    return df.where(F.col(col) > F.lit(start_year))


def asc_nulls_last(col: str) -> Column:
    return F.col(col).asc_nulls_last()


def keep_first(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep one row per key: the first by ``order``.

    A ``row_number() = 1`` filter lets Spark insert a partial per-key limit
    before the shuffle, so even a key holding a large share of the rows sends
    at most one row per map task across the network.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def split_repeated(df: DataFrame, key: str, most: int = REPEATED_KEYS) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` whose ``key`` no other row has, and all others, also those without a key.

    Only the keys are shuffled, to count them, so wide rows needn't be sorted to find the few that
    repeat. With more than ``most`` repeated keys, all rows count as others.
    """
    repeated = save_table(df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.count("*").alias("_n"))
                          .where(F.col("_n") > 1), "repeated-keys")
    if repeated.count() > most:
        return df.where(F.lit(False)), df
    marked = df.join(F.broadcast(repeated), F.col(key) == F.col("_key"), "left")
    once = F.col("_n").isNull() & F.col(key).isNotNull()
    return marked.where(once).select(*df.columns), marked.where(~once).select(*df.columns)


def keep_first_wide(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """:func:`keep_first` for wide rows, most of which have a ``key`` of their own: only the others are ranked."""
    once, others = split_repeated(df, key)
    return once.unionByName(keep_first(others, [key], order))


def count_by(df: DataFrame, keys: list[str], name: str = "rows") -> DataFrame:
    """Rows per key; NULL keys form their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def save_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once: written to a new shared folder and read back.

    Spark then knows its size in bytes and broadcasts it to joins up to
    ``spark.sql.autoBroadcastJoinThreshold``; beyond it, they are shuffle joins with
    adaptive skew handling.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_lookup(df: DataFrame, dim: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join a lookup to ``df``; the lookup is computed once, and its stored size decides how."""
    return df.join(save_table(dim, "lookup"), on, how)


def explode_keys(dim: DataFrame, first: str, second: str, labels: tuple[str, str] | None = None,
                 key_name: str = "match_key", source_name: str = "matched_on") -> DataFrame:
    """One row per distinct non-NULL key of each lookup row, from two key columns.

    ``source_name`` says which column held the key: the label of ``first``, of
    ``second``, or ``both`` when they are equal. An equi-join on ``key_name``
    then replaces an ``a = k OR b = k`` condition, which Spark would otherwise
    plan as a nested loop; no shuffle is needed.
    """
    la, lb = labels or (first, second)
    a, b = F.col(first), F.col(second)
    same = a.isNotNull() & b.isNotNull() & (a == b)
    entries = F.array(
        F.struct(a.alias("k"), F.when(same, F.lit("both")).otherwise(F.lit(la)).alias("src")),
        F.struct(F.when(~same, b).alias("k"), F.lit(lb).alias("src")),
    )
    return (dim.select("*", F.explode(entries).alias("_kv"))
            .where(F.col("_kv.k").isNotNull())
            .withColumn(key_name, F.col("_kv.k"))
            .withColumn(source_name, F.col("_kv.src"))
            .drop("_kv"))


def patch_lookup(dim: DataFrame, additions: DataFrame, key: str) -> DataFrame:
    """Add ``additions`` rows whose ``key`` is not already in ``dim``.

    Columns missing on either side become NULL.
    """
    new_rows = additions.join(dim.select(key).where(F.col(key).isNotNull()).distinct(),
                              key, "left_anti")
    return dim.unionByName(new_rows, allowMissingColumns=True)
