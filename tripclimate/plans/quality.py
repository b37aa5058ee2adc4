"""Data-quality audits: key completeness, join coverage, orphans, duplicates, funnels.

Every audit is a DataFrame, so it runs where the data is and scales with it.
Lookup-side inputs are reduced to one row per key before they meet the
arrivals (per-key counts or flags), which keeps the joins free of fan-out and
lets them be broadcast; arrival-side inputs are reduced with partial
aggregates, so a port holding a large share of the rows costs one row per
map task, not one task with all its rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripclimate.functions.columns import is_closed, sas_date
from tripclimate.operators.tables import count_by, explode_keys, join_lookup, save_table


def audit_null_keys(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row: total rows and, per key column, how many rows miss it."""
    return df.agg(F.count(F.lit(1)).alias("total_rows"),
                  *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in cols])


def audit_join_coverage(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
    """Matched, unmatched and joined rows of a fact against a lookup, and completeness.

    ``matched_rows`` counts fact rows with at least one lookup row;
    ``joined_rows`` counts the rows an inner join would return, fan-out
    included; ``completeness = matched_rows / total_rows``. NULL keys never match.
    """
    per_key = count_by(dim.where(F.col(dim_key).isNotNull()), [dim_key], "_n")
    joined = join_lookup(fact.select(F.col(fact_key).alias("_k")), per_key, F.col("_k") == F.col(dim_key), "left")
    agg = joined.agg(F.count(F.lit(1)).alias("total_rows"),
                     F.count_if(F.col("_n").isNotNull()).alias("matched_rows"),
                     F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("joined_rows"))
    return agg.select("total_rows", "matched_rows",
                      (F.col("total_rows") - F.col("matched_rows")).alias("unmatched_rows"),
                      "joined_rows",
                      F.try_divide(F.col("matched_rows"), F.col("total_rows")).cast("double").alias("completeness"))


def orphan_keys(fact: DataFrame, fact_key: str, lookup_keys: DataFrame, lookup_key: str,
                candidates: DataFrame | None = None, candidate_key: str | None = None,
                flag: str = "matches_ident") -> DataFrame:
    """Fact key values with no lookup row, and how many fact rows each costs.

    With ``candidates``, ``flag`` says whether the value would match another key
    column (such as an airport ``ident``), which hints at a fix.
    """
    counts = count_by(fact.where(F.col(fact_key).isNotNull()), [fact_key], "rows")
    known = lookup_keys.select(F.col(lookup_key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    orphans = counts.join(known, F.col(fact_key) == F.col("_k"), "left_anti")
    if candidates is None:
        return orphans
    alt = candidates.select(F.col(candidate_key).alias("_alt")).where(F.col("_alt").isNotNull()).distinct()
    return (orphans.join(alt, F.col(fact_key) == F.col("_alt"), "left")
            .select(fact_key, "rows", F.col("_alt").isNotNull().alias(flag)))


def audit_repeated_codes(airports: DataFrame) -> DataFrame:
    """IATA codes (other than NULL and ``'0'``) held by more than one airport row."""
    coded = airports.where(F.col("iata_code").isNotNull() & (F.col("iata_code") != "0"))
    return (coded.groupBy("iata_code")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(~is_closed(F.col("type"))).alias("open_rows"),
                 F.countDistinct("iso_country").alias("iso_countries"))
            .where(F.col("rows") > 1))


def key_repetition(df: DataFrame, key: str, stage: str) -> DataFrame:
    """One row for ``stage``: keys seen more than once and rows beyond one per key."""
    per_key = count_by(df, [key], "_n")
    return per_key.agg(
        F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)).alias("repeated_keys"),
        (F.coalesce(F.sum("_n"), F.lit(0)) - F.count_if(F.col(key).isNotNull())).cast("bigint").alias("surplus_rows"),
    ).select(F.lit(stage).alias("stage"), "repeated_keys", "surplus_rows")


def audit_repeated_keys(stages: dict[str, DataFrame], key: str, where=None) -> DataFrame:
    """:func:`key_repetition` for several named stages, one row each.

    ``where`` limits every stage to a subset of rows first.
    """
    parts = [key_repetition(df.where(where) if where is not None else df, key, name)
             for name, df in stages.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_repeats_around_joins(fact: DataFrame, lookups: dict[str, tuple[DataFrame, str]], key: str) -> DataFrame:
    """:func:`key_repetition` of ``fact`` (``raw``) and of its inner join to all ``lookups`` (``joined``).

    ``lookups`` maps a column of ``fact`` to a lookup and its key column. The fact is read once:
    each row counts as many times as the join would return it.
    """
    times = F.lit(1)
    for i, (column, (dim, dim_key)) in enumerate(lookups.items()):
        per_code = count_by(dim.where(F.col(dim_key).isNotNull()), [dim_key], f"_n{i}")
        per_code = save_table(per_code.withColumnRenamed(dim_key, f"_code{i}"), "rows-per-code")
        fact = fact.join(per_code, F.col(column) == F.col(f"_code{i}"), "left")
        times = times * F.coalesce(F.col(f"_n{i}"), F.lit(0))
    per_key = fact.groupBy(key).agg(F.count(F.lit(1)).alias("raw"), F.sum(times).alias("joined"))

    def figures(stage):
        n, known = F.col(stage), F.col(key).isNotNull()
        return F.struct(F.lit(stage).alias("stage"), F.count_if(known & (n > 1)).alias("repeated_keys"),
                        (F.coalesce(F.sum(n), F.lit(0)) - F.count_if(known & (n > 0))).alias("surplus_rows"))

    return per_key.agg(F.array(figures("raw"), figures("joined")).alias("stages")).select(F.inline("stages"))


def duplicate_survivors(scoped: DataFrame, key: str, order: list[str], show: list[str]) -> DataFrame:
    """For each repeated key: its group size and the surviving row's ``show`` columns.

    The survivor is the first row by ``order`` (ascending, NULLs last). One
    aggregation computes both, and it combines rows map-side, so a key with
    very many rows is reduced before the shuffle.
    """
    sort_key = []
    for c in order:
        sort_key += [F.col(c).isNull().alias(f"_null_{c}"), F.col(c).alias(f"_v_{c}")]
    payload = F.struct(*sort_key, *[F.col(c).alias(f"_show_{c}") for c in show])
    agg = (scoped.groupBy(key)
           .agg(F.count(F.lit(1)).alias("group_size"), F.min(payload).alias("_best"))
           .where(F.col("group_size") > 1))
    return (agg.select(key, "group_size", *[F.col(f"_best._show_{c}").alias(c) for c in show])
            .orderBy(F.col(key).asc_nulls_last()))


def audit_cleaning(raw: DataFrame, clean: DataFrame, key: str) -> DataFrame:
    """Rows and distinct non-NULL codes that cleaning removed from a lookup.

    Both tables are tagged and counted per code in one aggregation, then summed.
    """
    tagged = (raw.select(F.col(key).alias("_k"), F.lit(1).alias("_raw"), F.lit(0).alias("_kept"))
              .unionByName(clean.select(F.col(key).alias("_k"), F.lit(0).alias("_raw"), F.lit(1).alias("_kept"))))
    per_code = tagged.groupBy("_k").agg(F.sum("_raw").alias("_raw"), F.sum("_kept").alias("_kept"))
    totals = per_code.agg(
        F.coalesce(F.sum("_raw"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.coalesce(F.sum("_kept"), F.lit(0)).cast("bigint").alias("kept_rows"),
        F.count_if(F.col("_k").isNotNull() & (F.col("_raw") > 0) & (F.col("_kept") == 0)).alias("dropped_codes"))
    return totals.select("raw_rows", "kept_rows", (F.col("raw_rows") - F.col("kept_rows")).alias("dropped_rows"),
                         "dropped_codes")


def audit_funnel(staged: DataFrame, origins: DataFrame, airports: DataFrame,
                 scoped_origins: DataFrame, scoped_airports: DataFrame, key: str = "cicid") -> DataFrame:
    """Distinct records left at each stage: all, with an origin, with an airport,
    with one row matching both, and in scope.

    Each lookup side becomes one row per code with two flags (known, in scope),
    joined by broadcast; the flags are then combined per record with one
    aggregation, which combines rows map-side before the shuffle on ``key``.
    """
    def flags(dim, code, scoped, scoped_code, name):
        known = dim.select(F.col(code).alias("_code")).where(F.col("_code").isNotNull()).distinct()
        inside = scoped.select(F.col(scoped_code).alias("_code")).where(F.col("_code").isNotNull()).distinct()
        table = (known.withColumn("_in", F.lit(False))
                 .unionByName(inside.withColumn("_in", F.lit(True)))
                 .groupBy("_code").agg(F.max("_in").alias(f"_{name}_scope"))
                 .select(F.col("_code").alias(f"_{name}_code"), F.lit(True).alias(f"_{name}"), f"_{name}_scope"))
        return save_table(table, "lookup-flags")

    rows = staged.select(key, "i94cit", "i94port")
    rows = rows.join(flags(origins, "sas_code", scoped_origins, "sas_code", "o"),
                     F.col("i94cit") == F.col("_o_code"), "left")
    rows = rows.join(flags(airports, "canon_iata_code", scoped_airports, "_port", "a"),
                     F.col("i94port") == F.col("_a_code"), "left")

    def t(c):
        return F.coalesce(F.col(c), F.lit(False))

    per_record = rows.groupBy(key).agg(
        F.max(t("_o")).alias("o"), F.max(t("_a")).alias("a"),
        F.max(t("_o") & t("_a")).alias("both"), F.max(t("_o_scope") & t("_a_scope")).alias("scope"))
    per_record = per_record.where(F.col(key).isNotNull())
    return per_record.agg(F.count(F.lit(1)).alias("all_records"),
                          F.count_if("o").alias("with_origin"), F.count_if("a").alias("with_airport"),
                          F.count_if("both").alias("with_both"), F.count_if("scope").alias("in_scope"))


def audit_temperature_coverage(gold: DataFrame, means: DataFrame) -> DataFrame:
    """Gold route-months whose origin or arrival country has no temperature mean.

    One row per (year, month, role, country) with the number of gold rows
    affected; a mean counts only if some reading was not NULL. Gold is read
    once: reduced to routes, then each route feeds both roles.
    """
    known = (means.where(F.col("readings") > 0)
             .select(F.col("canon_country_name").alias("_c"), F.col("year").alias("_y"), F.col("month").alias("_m")))
    routes = gold.groupBy("year", "month", "origin_country_name", "arrival_country_name").agg(
        F.count(F.lit(1)).alias("_n"))
    roles = F.array(*[F.struct(F.lit(role).alias("role"), F.col(f"{role}_country_name").alias("country_name"))
                      for role in ("origin", "arrival")])
    counts = (routes.select("year", "month", "_n", F.inline(roles))
              .groupBy("year", "month", "role", "country_name").agg(F.sum("_n").cast("bigint").alias("arrivals")))
    missing = counts.join(known, (F.col("country_name") == F.col("_c")) & (F.col("year") == F.col("_y"))
                          & (F.col("month") == F.col("_m")), "left_anti")
    return missing.select("year", "month", "role", "country_name", "arrivals")


def audit_conflicting_readings(staged: DataFrame) -> DataFrame:
    """State-months with more than one staged row, and how many distinct temperatures they hold."""
    return (staged.groupBy("country_name", "state_name", "dt")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("average_temp").alias("distinct_readings"))
            .where(F.col("rows") > 1))


def reconcile_files(read: DataFrame, loaded: DataFrame, key: str = "file_id",
                    label: str = "input_file") -> DataFrame:
    """Per source file: rows read, rows that reached the target, rows dropped.

    ``read`` carries both the file's ``label`` (its path) and its ``key`` (the
    lineage id stored in the target); ``loaded`` carries the ``key``. Files with
    no loaded row report zero.
    """
    r = (read.where(F.col(label).isNotNull()).groupBy(label, key)
         .agg(F.count(F.lit(1)).alias("rows_read")))
    l_ = count_by(loaded, [key], "rows_loaded").withColumnRenamed(key, "_key")
    joined = r.join(l_, F.col(key) == F.col("_key"), "left")
    loaded_n = F.coalesce(F.col("rows_loaded"), F.lit(0)).cast("bigint")
    return joined.select(F.col(label).alias("input_file"), "rows_read", loaded_n.alias("rows_loaded"),
                         (F.col("rows_read") - loaded_n).alias("rows_dropped"))


def match_any_key(fact: DataFrame, fact_key: str, dim: DataFrame, first: str, second: str,
                  labels: tuple[str, str], dim_id: str) -> DataFrame:
    """Each distinct fact key against lookup rows matching it on either key column.

    A lookup row matching on both columns appears once with ``both``. The
    lookup keys are exploded first, so the join is an equi-join, not a nested
    loop.
    """
    counts = count_by(fact.where(F.col(fact_key).isNotNull()), [fact_key], "arrival_rows")
    keys = explode_keys(dim.select(dim_id, first, second), first, second, labels)
    joined = counts.join(keys.select(F.col(dim_id).alias("_id"), "match_key", "matched_on"),
                         F.col(fact_key) == F.col("match_key"), "inner")
    return joined.select(fact_key, F.col("_id").alias(dim_id), "matched_on", "arrival_rows")


def decode_dates(arrivals: DataFrame) -> DataFrame:
    """Arrival and departure dates from SAS day numbers, and the stay in days."""
    arrival, departure = sas_date("arrdate"), sas_date("depdate")
    return arrivals.select(F.col("cicid").cast("bigint").alias("cicid"), arrival.alias("arrival_date"),
                           departure.alias("departure_date"),
                           F.datediff(departure, arrival).alias("stay_days"))


def audit_references(fact: DataFrame, checks: dict[str, tuple[str, DataFrame, str]]) -> DataFrame:
    """Referential checks that should find nothing: rows whose key has no match.

    ``checks`` maps a check name to ``(fact_col, reference, ref_col)``. One pass over
    ``fact`` counts the keys of all checks, so the join sees one row per check and key.
    A NULL key counts as a violation; a check without violations has a row of zeros.
    """
    keys = F.array(*[F.struct(F.lit(name).alias("check"), F.col(col).cast("string").alias("key"))
                     for name, (col, _, _) in checks.items()])
    counts = count_by(fact.select(F.inline(keys)), ["check", "key"], "_n")
    known = reduce(DataFrame.unionByName, [
        ref.select(F.lit(name).alias("check"), F.col(ref_col).cast("string").alias("key"))
        for name, (_, ref, ref_col) in checks.items()]).where(F.col("key").isNotNull()).distinct()
    missing = counts.join(known, ["check", "key"], "left_anti")
    found = missing.agg(*[F.struct(
        F.lit(name).alias("check"),
        F.coalesce(F.sum(F.when(F.col("check") == name, F.col("_n"))), F.lit(0)).cast("bigint").alias("violating_rows"),
        F.count_if(F.col("check") == name).alias("violating_keys")).alias(name) for name in checks])
    return found.select(F.inline(F.array(*map(F.col, checks))))


#: Plausible range of an arrival's age in years.
AGE_RANGE = (0, 100)


def audit_arrival_values(staged: DataFrame) -> DataFrame:
    """Per source file: rows, and rows with implausible or missing values.

    Counts rows without a departure date, with a departure before the arrival,
    with an age outside 0-100, and without a usable birth year.
    """
    low, high = AGE_RANGE
    return (staged.groupBy("input_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("depdate").isNull()).alias("missing_departure"),
        F.count_if(F.col("depdate") < F.col("arrdate")).alias("departure_before_arrival"),
        F.count_if((F.col("i94bir") < low) | (F.col("i94bir") > high)).alias("age_out_of_range"),
        F.count_if(F.col("birth_year").isNull()).alias("missing_birth_year")))


def rows_by_port_month(staged: DataFrame) -> DataFrame:
    """Rows and distinct records per port, year and month; a NULL port is its own group."""
    return (staged.groupBy("i94port", "year", "month")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("cicid").alias("records")))


# DuckDB statements for the audits over the raw tables.
def _quality_sql():
    from tripclimate.plans.analytics import COUNTRY_MONTH_TEMPERATURE_SQL
    from tripclimate.plans.gold import (ARRIVAL_COUNTRY, GOLD_ARRIVALS_SQL, ORIGIN_COUNTRIES,
                                        SCOPED_ARRIVALS_SQL)
    from tripclimate.plans.lookups import AIRPORT_LOOKUP_SQL, ORIGIN_LOOKUP_SQL, PATCHED_AIRPORT_LOOKUP_SQL
    from tripclimate.plans.staging import STAGED_ARRIVALS_SQL, STAGED_TEMPERATURES_SQL

    names = ", ".join(f"'{n}'" for n in ORIGIN_COUNTRIES)
    sql = {}
    sql["null_keys"] = """
SELECT count(*) AS total_rows, count(*) FILTER (WHERE cicid IS NULL) AS null_cicid,
       count(*) FILTER (WHERE i94cit IS NULL) AS null_i94cit,
       count(*) FILTER (WHERE i94port IS NULL) AS null_i94port,
       count(*) FILTER (WHERE i94yr IS NULL) AS null_i94yr,
       count(*) FILTER (WHERE i94mon IS NULL) AS null_i94mon
FROM arrivals
"""

    def coverage(fact_key, dim, dim_key):
        return f"""
WITH k AS (SELECT {dim_key} AS k, count(*) AS n FROM {dim} WHERE {dim_key} IS NOT NULL GROUP BY 1),
j AS (SELECT k.n FROM arrivals a LEFT JOIN k ON a.{fact_key} = k.k)
SELECT count(*) AS total_rows, count(n) AS matched_rows, count(*) - count(n) AS unmatched_rows,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS joined_rows,
       CAST(count(n) AS DOUBLE) / count(*) AS completeness
FROM j
"""
    sql["origin_coverage"] = coverage("i94cit", "sas_countries", "sas_code")
    sql["port_coverage"] = coverage("i94port", "airport_codes", "iata_code")

    def orphans(lookup):
        return f"""
WITH lookup AS ({lookup}),
counts AS (SELECT i94port, count(*) AS rows FROM arrivals WHERE i94port IS NOT NULL GROUP BY i94port)
SELECT c.i94port, c.rows,
       c.i94port IN (SELECT ident FROM airport_codes WHERE ident IS NOT NULL) AS matches_ident
FROM counts c
WHERE c.i94port NOT IN (SELECT iata_code FROM lookup WHERE iata_code IS NOT NULL)
"""
    sql["orphan_ports"] = orphans(AIRPORT_LOOKUP_SQL)
    sql["orphan_ports_after_patch"] = orphans(PATCHED_AIRPORT_LOOKUP_SQL)
    sql["repeated_iata"] = """
SELECT iata_code, count(*) AS rows,
       count(*) FILTER (WHERE type IS NULL OR type <> 'closed') AS open_rows,
       count(DISTINCT iso_country) AS iso_countries
FROM airport_codes
WHERE iata_code IS NOT NULL AND iata_code <> '0'
GROUP BY iata_code HAVING count(*) > 1
"""

    def repetition(stage, src):
        return f"""
SELECT '{stage}' AS stage,
       count(*) FILTER (WHERE cicid IS NOT NULL AND n > 1) AS repeated_keys,
       CAST(coalesce(sum(n), 0) - count(*) FILTER (WHERE cicid IS NOT NULL) AS BIGINT) AS surplus_rows
FROM (SELECT cicid, count(*) AS n FROM ({src}) s GROUP BY cicid) g
"""
    sql["repeated_cicid"] = (repetition("raw", "SELECT cicid FROM arrivals") + " UNION ALL "
                             + repetition("joined", SCOPED_ARRIVALS_SQL) + " UNION ALL "
                             + repetition("gold", GOLD_ARRIVALS_SQL))
    sql["duplicate_survivors"] = f"""
WITH scoped AS ({SCOPED_ARRIVALS_SQL}),
ranked AS (
  SELECT cicid, i94port, arrival_city_name, input_file,
         count(*) OVER (PARTITION BY cicid) AS group_size,
         row_number() OVER (PARTITION BY cicid ORDER BY arrival_city_name ASC NULLS LAST,
                            input_file ASC NULLS LAST, i94port ASC NULLS LAST) AS rn
  FROM scoped
)
SELECT cicid, group_size, i94port, arrival_city_name, input_file
FROM ranked WHERE rn = 1 AND group_size > 1 ORDER BY cicid
"""
    sql["airport_cleaning"] = f"""
WITH lookup AS ({AIRPORT_LOOKUP_SQL}),
counts AS (
  SELECT (SELECT count(*) FROM airport_codes) AS raw_rows, (SELECT count(*) FROM lookup) AS kept_rows,
         (SELECT count(DISTINCT iata_code) FROM airport_codes
          WHERE iata_code IS NOT NULL AND iata_code NOT IN (SELECT iata_code FROM lookup)) AS dropped_codes
)
SELECT raw_rows, kept_rows, raw_rows - kept_rows AS dropped_rows, dropped_codes FROM counts
"""
    sql["arrival_funnel"] = f"""
WITH staged AS ({STAGED_ARRIVALS_SQL}), origins AS ({ORIGIN_LOOKUP_SQL}), airports AS ({AIRPORT_LOOKUP_SQL}),
flags AS (
  SELECT s.cicid,
         s.i94cit IN (SELECT sas_code FROM origins) AS o,
         s.i94port IN (SELECT canon_iata_code FROM airports) AS a,
         s.i94cit IN (SELECT sas_code FROM origins WHERE canon_country_name IN ({names}))
           AND s.i94port IN (SELECT canon_iata_code FROM airports WHERE country_code2 = '{ARRIVAL_COUNTRY}')
           AS scope
  FROM staged s
)
SELECT count(DISTINCT cicid) AS all_records,
       count(DISTINCT cicid) FILTER (WHERE o) AS with_origin,
       count(DISTINCT cicid) FILTER (WHERE a) AS with_airport,
       count(DISTINCT cicid) FILTER (WHERE o AND a) AS with_both,
       count(DISTINCT cicid) FILTER (WHERE scope) AS in_scope
FROM flags
"""
    sql["temperature_coverage"] = f"""
WITH gold AS ({GOLD_ARRIVALS_SQL}), means AS ({COUNTRY_MONTH_TEMPERATURE_SQL}),
roles AS (SELECT year, month, 'origin' AS role, origin_country_name AS country_name FROM gold
          UNION ALL
          SELECT year, month, 'arrival' AS role, arrival_country_name AS country_name FROM gold)
SELECT year, month, role, country_name, count(*) AS arrivals
FROM roles r
WHERE NOT EXISTS (SELECT 1 FROM means m WHERE m.readings > 0 AND m.canon_country_name = r.country_name
                  AND m.year = r.year AND m.month = r.month)
GROUP BY ALL
"""
    sql["temperature_conflicts"] = f"""
SELECT country_name, state_name, dt, count(*) AS rows, count(DISTINCT average_temp) AS distinct_readings
FROM ({STAGED_TEMPERATURES_SQL}) s
GROUP BY ALL HAVING count(*) > 1
"""
    sql["reconcile_files"] = f"""
WITH gold AS ({GOLD_ARRIVALS_SQL}),
r AS (SELECT source_file AS input_file, md5('immigration:' || source_file) AS file_id, count(*) AS rows_read
      FROM arrivals WHERE source_file IS NOT NULL GROUP BY 1, 2),
l AS (SELECT file_id, count(*) AS rows_loaded FROM gold GROUP BY 1)
SELECT r.input_file, r.rows_read, coalesce(l.rows_loaded, 0) AS rows_loaded,
       r.rows_read - coalesce(l.rows_loaded, 0) AS rows_dropped
FROM r LEFT JOIN l ON l.file_id = r.file_id
"""
    sql["match_ports_any_key"] = """
WITH counts AS (SELECT i94port, count(*) AS arrival_rows FROM arrivals WHERE i94port IS NOT NULL GROUP BY 1)
SELECT c.i94port, a.ident,
       CASE WHEN a.iata_code = c.i94port AND a.ident = c.i94port THEN 'both'
            WHEN a.iata_code = c.i94port THEN 'iata' ELSE 'ident' END AS matched_on,
       c.arrival_rows
FROM counts c JOIN airport_codes a ON a.iata_code = c.i94port OR a.ident = c.i94port
"""
    sql["decode_arrival_dates"] = """
WITH d AS (
  SELECT cicid, DATE '1960-01-01' + TRY_CAST(arrdate AS INTEGER) AS arrival_date,
         DATE '1960-01-01' + TRY_CAST(depdate AS INTEGER) AS departure_date
  FROM arrivals
)
SELECT cicid, arrival_date, departure_date, CAST(departure_date - arrival_date AS INTEGER) AS stay_days FROM d
"""
    sql["arrival_values"] = f"""
SELECT input_file, count(*) AS rows,
       count(*) FILTER (WHERE depdate IS NULL) AS missing_departure,
       count(*) FILTER (WHERE depdate < arrdate) AS departure_before_arrival,
       count(*) FILTER (WHERE i94bir < 0 OR i94bir > 100) AS age_out_of_range,
       count(*) FILTER (WHERE birth_year IS NULL) AS missing_birth_year
FROM ({STAGED_ARRIVALS_SQL}) s GROUP BY input_file
"""
    def ref_check(name, fact_col, ref_sql, ref_col):
        return f"""
SELECT '{name}' AS "check", CAST(coalesce(sum(n), 0) AS BIGINT) AS violating_rows, count(*) AS violating_keys
FROM (SELECT {fact_col} AS k, count(*) AS n FROM gold GROUP BY 1) c
WHERE NOT EXISTS (SELECT 1 FROM ({ref_sql}) r WHERE r.{ref_col} = c.k)
"""
    from tripclimate.plans.gold import GOLD_TEMPERATURES_SQL
    sql["gold_references"] = f"WITH gold AS ({GOLD_ARRIVALS_SQL}) " + " UNION ALL ".join([
        ref_check("port_in_airports", "i94port", AIRPORT_LOOKUP_SQL, "canon_iata_code"),
        ref_check("origin_in_origins", "origin_country_name", ORIGIN_LOOKUP_SQL, "canon_country_name"),
        ref_check("origin_in_temperatures", "origin_country_name", GOLD_TEMPERATURES_SQL, "canon_country_name"),
        ref_check("arrival_in_temperatures", "arrival_country_name", GOLD_TEMPERATURES_SQL, "canon_country_name"),
    ])
    sql["arrivals_by_port_month"] = """
SELECT i94port, TRY_CAST(i94yr AS INTEGER) AS year, TRY_CAST(i94mon AS INTEGER) AS month,
       count(*) AS rows, count(DISTINCT cicid) AS records
FROM arrivals GROUP BY ALL
"""
    return sql


_SQL = _quality_sql()
AUDIT_NULL_KEYS_SQL = _SQL["null_keys"]
AUDIT_ORIGIN_COVERAGE_SQL = _SQL["origin_coverage"]
AUDIT_PORT_COVERAGE_SQL = _SQL["port_coverage"]
ORPHAN_PORTS_SQL = _SQL["orphan_ports"]
ORPHAN_PORTS_AFTER_PATCH_SQL = _SQL["orphan_ports_after_patch"]
AUDIT_REPEATED_IATA_SQL = _SQL["repeated_iata"]
AUDIT_REPEATED_CICID_SQL = _SQL["repeated_cicid"]
DUPLICATE_CICID_SURVIVORS_SQL = _SQL["duplicate_survivors"]
AUDIT_AIRPORT_CLEANING_SQL = _SQL["airport_cleaning"]
AUDIT_ARRIVAL_FUNNEL_SQL = _SQL["arrival_funnel"]
AUDIT_TEMPERATURE_COVERAGE_SQL = _SQL["temperature_coverage"]
AUDIT_TEMPERATURE_CONFLICTS_SQL = _SQL["temperature_conflicts"]
RECONCILE_FILES_SQL = _SQL["reconcile_files"]
MATCH_PORTS_ANY_KEY_SQL = _SQL["match_ports_any_key"]
DECODE_ARRIVAL_DATES_SQL = _SQL["decode_arrival_dates"]
ARRIVALS_BY_PORT_MONTH_SQL = _SQL["arrivals_by_port_month"]
AUDIT_ARRIVAL_VALUES_SQL = _SQL["arrival_values"]
AUDIT_GOLD_REFERENCES_SQL = _SQL["gold_references"]
