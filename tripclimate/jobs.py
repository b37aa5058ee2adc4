"""Runnable jobs: one function per published table, audit or report.

Each job takes a session and the folder holding the raw tables
(``<source_root>/<table>.parquet``) and returns a DataFrame. Jobs that publish
or load data write under ``lake_root`` (by default a new folder under the
session's ``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripclimate.functions.columns import file_id
from tripclimate.operators.tables import save_table
from tripclimate.plans import (analytics, approx, arrival_store, extract, gold, lookups, maintenance, quality,
                               rejects, staging)
from tripclimate.session import fresh_dir
from tripclimate.sources.scans import scan_lookup, scan_table
from tripclimate.sources.sinks import register_tables, sink_parquet


def _lake(spark: SparkSession, lake_root: str | None) -> str:
    return lake_root or fresh_dir(spark, "lake")


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


# ---- building blocks shared by the jobs -------------------------------------------------

def origin_table(spark, root) -> DataFrame:
    return lookups.origin_lookup(scan_table(spark, root, "sas_countries"))


def country_table(spark, root) -> DataFrame:
    return lookups.country_lookup(scan_table(spark, root, "country_codes"))


def airport_table(spark, root) -> DataFrame:
    return lookups.airport_lookup(scan_table(spark, root, "airport_codes"),
                                  scan_table(spark, root, "country_codes"))


def staged_arrivals(spark, root) -> DataFrame:
    return staging.stage_arrivals(scan_table(spark, root, "arrivals"))


def staged_temperatures(spark, root, start_year=staging.DEFAULT_START_YEAR,
                        shift_years=staging.DEFAULT_SHIFT_YEARS) -> DataFrame:
    raw = scan_table(spark, root, "land_temperatures", with_file=True)
    return staging.stage_temperatures(raw, start_year, shift_years)


def scoped_table(spark, root) -> DataFrame:
    return gold.scoped_arrivals(staged_arrivals(spark, root), origin_table(spark, root),
                                airport_table(spark, root))


def gold_arrival_table(spark, root, columns: list[str] | None = None) -> DataFrame:
    return gold.gold_arrivals(staged_arrivals(spark, root), origin_table(spark, root),
                              airport_table(spark, root), columns)


ROUTE_COLUMNS = analytics.ROUTE


def gold_temperature_table(spark, root) -> DataFrame:
    return gold.gold_temperatures(staged_temperatures(spark, root))


# ---- published lookups -----------------------------------------------------------------

def _publish(spark, df: DataFrame, lake_root: str | None, name: str) -> DataFrame:
    path = f"{_lake(spark, lake_root)}/lookups/{name}"
    sink_parquet(df, path)
    return spark.read.parquet(path)


def publish_origin_lookup(spark: SparkSession, source_root: str, lake_root: str | None = None) -> DataFrame:
    """Origin codes with canonical country names, defunct codes removed; published as Parquet."""
    return _publish(spark, origin_table(spark, source_root), lake_root, "sas_countries")


def publish_country_lookup(spark: SparkSession, source_root: str, lake_root: str | None = None) -> DataFrame:
    """Countries with upper-cased canonical names and codes; published as Parquet."""
    return _publish(spark, country_table(spark, source_root), lake_root, "country_codes")


def publish_airport_lookup(spark: SparkSession, source_root: str, lake_root: str | None = None) -> DataFrame:
    """One airport per IATA code with region, coordinates and country; published as Parquet."""
    return _publish(spark, airport_table(spark, source_root), lake_root, "airport_codes")


def publish_city_demographics(spark: SparkSession, source_root: str, lake_root: str | None = None) -> DataFrame:
    """City demographics under their published column names; published as Parquet."""
    cities = lookups.city_demographics(scan_table(spark, source_root, "city_demographics"))
    return _publish(spark, cities, lake_root, "city_demographics")


def publish_lookups(spark: SparkSession, source_root: str, lake_root: str | None = None,
                    jdbc_url: str | None = None) -> DataFrame:
    """Publish the origin, country and airport lookups together; one summary row per lookup."""
    target = f"{_lake(spark, lake_root)}/lookups"
    paths = lookups.publish_lookups(spark, source_root, target, jdbc_url)
    parts = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("lookup"), F.lit(p).alias("path"), "rows")
             for name, p in sorted(paths.items())]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def patch_airport_lookup(spark: SparkSession, source_root: str) -> DataFrame:
    """The airport lookup plus the hand-listed busy ports it lacks."""
    patched = lookups.patched_airport_lookup(airport_table(spark, source_root),
                                             scan_table(spark, source_root, "port_patches"))
    return patched.select("ident", "type", "name", "iso_country", "iso_region", "city_name",
                          "iata_code", "coordinates", "state_code", "country_code2")


def sas_iso_crosswalk(spark: SparkSession, source_root: str) -> DataFrame:
    """Origin codes mapped to ISO country codes by canonical name."""
    return lookups.sas_iso_crosswalk(origin_table(spark, source_root),
                                     scan_table(spark, source_root, "country_codes"))


# ---- staging and gold ----------------------------------------------------------------

def stage_arrivals(spark: SparkSession, source_root: str, lake_root: str | None = None) -> DataFrame:
    """Stage arrivals as a CSV tree partitioned by year, month and port; returns the staged rows.

    The tree reads back with :func:`staging.scan_staged_arrivals`; the returned
    DataFrame is the staged plan itself, which avoids listing every partition
    folder again just to return it.
    """
    staged = staged_arrivals(spark, source_root)
    staging.write_staged_arrivals(staged, f"{_lake(spark, lake_root)}/staging/immigration")
    return staged


def stage_temperatures(spark: SparkSession, source_root: str, lake_root: str | None = None) -> DataFrame:
    """Stage temperatures as a CSV tree partitioned by year, month and country; returns the staged rows."""
    staged = staged_temperatures(spark, source_root)
    staging.write_staged_temperatures(staged, f"{_lake(spark, lake_root)}/staging/temperature")
    return staged


def gold_arrivals(spark: SparkSession, source_root: str, lake_root: str | None = None,
                  load_ts: dt.datetime | None = None, mode: str = "append") -> DataFrame:
    """Load gold arrivals with file and load logs under one load hour; returns the loaded rows."""
    return gold.load_gold_arrivals(spark, staged_arrivals(spark, source_root),
                                   origin_table(spark, source_root), airport_table(spark, source_root),
                                   _lake(spark, lake_root), load_ts or _now(), mode)


def gold_temperatures(spark: SparkSession, source_root: str, lake_root: str | None = None,
                      load_ts: dt.datetime | None = None, mode: str = "append") -> DataFrame:
    """Load gold temperatures with file and load logs under one load hour; returns the loaded rows."""
    return gold.load_gold_temperatures(spark, staged_temperatures(spark, source_root),
                                       _lake(spark, lake_root), load_ts or _now(), mode)


def enrich_all_arrivals(spark: SparkSession, source_root: str) -> DataFrame:
    """Every arrival record beside its origin and airport geography, also where either is unknown."""
    return gold.all_arrivals(staged_arrivals(spark, source_root), origin_table(spark, source_root),
                             airport_table(spark, source_root))


def _published(spark, lake: str) -> tuple[DataFrame, DataFrame]:
    return scan_lookup(spark, lake, "sas_countries"), scan_lookup(spark, lake, "airport_codes")


def load_arrivals_month(spark: SparkSession, source_root: str, lake_root: str | None = None, year: int = 2016,
                        month: int = 4, load_ts: dt.datetime | None = None) -> DataFrame:
    """Load one month into gold from a lake's staged tree and lookups; returns the month's gold rows.

    Loading a month again replaces its earlier load. Without ``lake_root``, the staged tree
    and the lookups are first written to a new lake.
    """
    lake = _lake(spark, lake_root)
    if lake_root is None:
        publish_lookups(spark, source_root, lake)
        stage_arrivals(spark, source_root, lake)
    staged = save_table(staging.scan_staged_month(spark, f"{lake}/staging/immigration", year, month), "staged-month")
    return gold.load_gold_arrivals(spark, staged, *_published(spark, lake), lake, load_ts or _now(),
                                   source=f"{gold.MONTH_SOURCE}{year}-{month:02d}")


def recover_orphan_arrivals(spark: SparkSession, source_root: str, lake_root: str | None = None,
                            load_ts: dt.datetime | None = None) -> DataFrame:
    """Patch missing ports into the published airports and load the arrivals they had kept out of gold.

    Returns the rows added; a second run adds none. Without ``lake_root``, gold is first
    loaded into a new lake.
    """
    lake = _lake(spark, lake_root)
    if lake_root is None:
        gold_arrivals(spark, source_root, lake)
    airports = airport_table(spark, source_root)
    extended = _publish(spark, lookups.extended_airport_lookup(
        airports, scan_table(spark, source_root, "port_patches"), scan_table(spark, source_root, "country_codes")),
        lake, "airport_codes")
    # a record not in gold yet can only have come through one of the added ports
    added = extended.join(airports.select("canon_iata_code"), "canon_iata_code", "left_anti")
    return arrival_store.add_missing_arrivals(spark, staged_arrivals(spark, source_root), origin_table(spark, source_root),
                                              added, lake, load_ts or _now())


def withdraw_arrival_files(spark: SparkSession, source_root: str, lake_root: str | None = None, part: str = "/2016/07/",
                           load_ts: dt.datetime | None = None) -> DataFrame:
    """Take the delivered files whose path contains ``part`` out of gold; returns each record that they had given.

    Records that other files have too are brought back from there. The files may be loaded again
    later. Without ``lake_root``, gold is first loaded into a new lake.
    """
    lake = _lake(spark, lake_root)
    if lake_root is None:
        gold_arrivals(spark, source_root, lake)
    return arrival_store.withdraw_files(spark, lake, staged_arrivals(spark, source_root), origin_table(spark, source_root),
                                        airport_table(spark, source_root), F.col("input_file").contains(part), load_ts or _now())


def rejected_arrivals(spark: SparkSession, source_root: str, lake_root: str | None = None) -> DataFrame:
    """Quarantine every arrival row that doesn't reach gold, with the reason; returns its keys.

    The quarantine table has all source columns. Rejected and kept rows must add up to the
    rows read, file by file.
    """
    staged = staged_arrivals(spark, source_root)
    kept, rejected = rejects.part_rows(rejects.with_reason(
        staged, origin_table(spark, source_root), airport_table(spark, source_root)))
    path = f"{_lake(spark, lake_root)}/quarantine/{gold.ARRIVALS_DATASET}"
    # most rows come straight from the scan, evenly dealt, and needn't be shuffled to be written
    rejected.drop("arrival_city_name").write.mode("overwrite").parquet(path)
    rejected = spark.read.parquet(path)
    missing = rejects.unaccounted_files(staged, rejected, kept).first()
    if missing:
        raise RuntimeError(f"rejected and kept rows of {missing.input_file} differ from the rows read")
    return rejected.select("cicid", "i94cit", "i94port", "input_file", "reason")


def refresh_lake(spark: SparkSession, source_root: str, lake_root: str | None = None,
                 load_ts: dt.datetime | None = None) -> DataFrame:
    """Build a whole lake, each zone from what the one before wrote; returns every table's row count."""
    lake, load_ts = _lake(spark, lake_root), load_ts or _now()
    published = lookups.publish_lookups(spark, source_root, f"{lake}/lookups")
    stage_arrivals(spark, source_root, lake)
    stage_temperatures(spark, source_root, lake)
    # the trees have many small text files, so each is read back once
    staged = {gold.ARRIVALS_DATASET: save_table(staging.scan_staged_arrivals(spark, f"{lake}/staging/immigration"), "staged"),
              gold.TEMPERATURES_DATASET: save_table(staging.scan_staged_temperatures(spark, f"{lake}/staging/temperature"), "staged")}
    gold.load_gold_arrivals(spark, staged[gold.ARRIVALS_DATASET], *_published(spark, lake), lake, load_ts)
    gold.load_gold_temperatures(spark, staged[gold.TEMPERATURES_DATASET], lake, load_ts)
    tables = [("lookup", name, spark.read.parquet(path)) for name, path in published.items()]
    for dataset, rows in staged.items():
        paths = gold.lake_paths(lake, dataset)
        named = F.col("file_id").isNotNull()
        tables += [("staged", dataset, rows), ("gold", dataset, gold.read_committed(spark, lake, dataset)),
                   ("file_log", dataset, spark.read.parquet(paths["files"]).where(named)),
                   ("load_log", dataset, spark.read.parquet(paths["loads"]).where(named))]
    counts = [df.agg(F.count("*").alias("rows")).select(F.lit(zone).alias("zone"), F.lit(name).alias("dataset"), "rows")
              for zone, name, df in tables]
    return reduce(DataFrame.unionByName, counts)


def arrival_file_log(spark: SparkSession, source_root: str, lake_root: str | None = None,
                     load_ts: dt.datetime | None = None) -> DataFrame:
    """Log each arrival source file once under the load hour: dataset, stable id and base name."""
    files = gold.file_log(staged_arrivals(spark, source_root), gold.ARRIVALS_DATASET)
    return _log_files(spark, files, lake_root, gold.ARRIVALS_DATASET, load_ts)


def temperature_file_log(spark: SparkSession, source_root: str, lake_root: str | None = None,
                         load_ts: dt.datetime | None = None) -> DataFrame:
    """Log each temperature source file that contributes staged rows under the load hour."""
    files = gold.file_log(staged_temperatures(spark, source_root), gold.TEMPERATURES_DATASET)
    return _log_files(spark, files, lake_root, gold.TEMPERATURES_DATASET, load_ts)


def _log_files(spark, files, lake_root, dataset, load_ts) -> DataFrame:
    written = gold.write_file_log(files, _lake(spark, lake_root), dataset, load_ts or _now())
    return written.where(F.col("input_file").isNotNull())


def arrival_load_log(spark: SparkSession, source_root: str, load_ts: dt.datetime | None = None,
                     reason: str = "initial", lake_root: str | None = None) -> DataFrame:
    """Log the arrival files, then one load event per file at ``load_ts``; returns the events."""
    lake, load_ts = _lake(spark, lake_root), load_ts or _now()
    files = arrival_file_log(spark, source_root, lake, load_ts)
    return gold.write_load_log(files, lake, gold.ARRIVALS_DATASET, load_ts, reason)


# ---- analytics ----------------------------------------------------------------------

def temperature_direction(spark: SparkSession, source_root: str) -> DataFrame:
    """Per month and route: origin and arrival country means and the direction of travel."""
    return analytics.temperature_direction(gold_arrival_table(spark, source_root, ROUTE_COLUMNS),
                                           gold_temperature_table(spark, source_root))


def temperature_direction_strict(spark: SparkSession, source_root: str) -> DataFrame:
    """The flagship with ``same-temp`` for equal means and NULL when a mean is missing."""
    return analytics.temperature_direction(gold_arrival_table(spark, source_root, ROUTE_COLUMNS),
                                           gold_temperature_table(spark, source_root), strict=True)


def arrivals_with_temperatures(spark: SparkSession, source_root: str) -> DataFrame:
    """Every gold arrival beside the monthly means of its origin and arrival countries."""
    return analytics.arrivals_with_temperatures(gold_arrival_table(spark, source_root),
                                                gold_temperature_table(spark, source_root))


def country_month_temperature(spark: SparkSession, source_root: str) -> DataFrame:
    """Mean land temperature per canonical country, year and month."""
    return analytics.country_month_temperature(gold_temperature_table(spark, source_root))


def route_monthly_volume(spark: SparkSession, source_root: str) -> DataFrame:
    """Gold arrivals per route and month with the temperature difference."""
    return analytics.route_monthly_volume(gold_arrival_table(spark, source_root, ROUTE_COLUMNS),
                                          gold_temperature_table(spark, source_root))


def route_volume_trend(spark: SparkSession, source_root: str) -> DataFrame:
    """Route-months beside the previous month's arrivals and temperature difference."""
    return analytics.route_volume_trend(route_monthly_volume(spark, source_root))


def temperature_correlation(spark: SparkSession, source_root: str) -> DataFrame:
    """Correlation of monthly route volume with the temperature difference, per origin."""
    return analytics.temperature_correlation(route_monthly_volume(spark, source_root))


def stay_length_by_origin(spark: SparkSession, source_root: str) -> DataFrame:
    """Travellers and stay lengths per origin country and month."""
    cols = ["origin_country_name", "year", "month", "arrdate", "depdate"]
    return analytics.stay_length_by_origin(gold_arrival_table(spark, source_root, cols))


def arrivals_by_arrival_state(spark: SparkSession, source_root: str) -> DataFrame:
    """Gold arrivals per arrival state and month beside the state's city population."""
    cities = lookups.city_demographics(scan_table(spark, source_root, "city_demographics"))
    gold_rows = gold_arrival_table(spark, source_root, ["arrival_state_code", "year", "month"])
    return analytics.arrivals_by_arrival_state(gold_rows, cities)


def travel_by_temperature_anomaly(spark: SparkSession, source_root: str) -> DataFrame:
    """Arrivals per route and month beside how unusually warm or cold both countries were."""
    return analytics.travel_by_anomaly(gold_arrival_table(spark, source_root, ROUTE_COLUMNS),
                                       gold_temperature_table(spark, source_root))


def overstays_by_origin(spark: SparkSession, source_root: str) -> DataFrame:
    """Departures after the date admitted until, per origin country and class of admission."""
    cols = ["origin_country_name", "visatype", "depdate", "dtaddto"]
    return analytics.overstays_by_origin(gold_arrival_table(spark, source_root, cols))


def estimate_temperature_effect(spark: SparkSession, source_root: str) -> DataFrame:
    """How travel changes per degree of temperature difference, apart from route and month: one figure and its error."""
    return analytics.temperature_effect(route_monthly_volume(spark, source_root))


def visitors_present_by_day(spark: SparkSession, source_root: str) -> DataFrame:
    """Visitors in the country on each day per origin country, with the day's arrivals and departures."""
    cols = ["origin_country_name", "arrdate", "depdate"]
    return analytics.visitors_by_day(gold_arrival_table(spark, source_root, cols))


def temperature_country_list(spark: SparkSession, source_root: str) -> DataFrame:
    """Sorted distinct canonical countries with temperature readings."""
    return analytics.temperature_country_list(gold_temperature_table(spark, source_root))


# ---- data-quality audits ------------------------------------------------------------

def audit_null_keys(spark: SparkSession, source_root: str) -> DataFrame:
    """Total arrival rows and missing values in each join key."""
    return quality.audit_null_keys(scan_table(spark, source_root, "arrivals"),
                                   ["cicid", "i94cit", "i94port", "i94yr", "i94mon"])


def audit_origin_coverage(spark: SparkSession, source_root: str) -> DataFrame:
    """How many arrivals find their origin code in the raw origin list."""
    return quality.audit_join_coverage(scan_table(spark, source_root, "arrivals"),
                                       scan_table(spark, source_root, "sas_countries"), "i94cit", "sas_code")


def audit_port_coverage(spark: SparkSession, source_root: str) -> DataFrame:
    """How many arrivals find their port among raw airport IATA codes, fan-out included."""
    return quality.audit_join_coverage(scan_table(spark, source_root, "arrivals"),
                                       scan_table(spark, source_root, "airport_codes"), "i94port", "iata_code")


def orphan_ports(spark: SparkSession, source_root: str) -> DataFrame:
    """Arrival ports with no airport in the published lookup, and the rows each costs."""
    return quality.orphan_keys(scan_table(spark, source_root, "arrivals"), "i94port",
                               airport_table(spark, source_root), "iata_code",
                               scan_table(spark, source_root, "airport_codes"), "ident")


def orphan_ports_after_patch(spark: SparkSession, source_root: str) -> DataFrame:
    """Orphan ports left once the hand-listed ports are added to the lookup."""
    patched = lookups.patched_airport_lookup(airport_table(spark, source_root),
                                             scan_table(spark, source_root, "port_patches"))
    return quality.orphan_keys(scan_table(spark, source_root, "arrivals"), "i94port", patched, "iata_code",
                               scan_table(spark, source_root, "airport_codes"), "ident")


def audit_repeated_iata(spark: SparkSession, source_root: str) -> DataFrame:
    """IATA codes held by more than one raw airport row."""
    return quality.audit_repeated_codes(scan_table(spark, source_root, "airport_codes"))


def audit_repeated_cicid(spark: SparkSession, source_root: str) -> DataFrame:
    """Repeated arrival ids before the joins, after joins and scope, and in gold.

    Gold is computed as it is loaded, so that the audit would show a fault in its de-duplication.
    """
    origins, airports = origin_table(spark, source_root), airport_table(spark, source_root)
    before = quality.audit_repeats_around_joins(staged_arrivals(spark, source_root), {
        "i94cit": (gold.scope_origins(origins), "sas_code"),
        "i94port": (gold.scope_airports(airports), "_port"),
    }, "cicid")
    return before.unionByName(quality.key_repetition(gold_arrival_table(spark, source_root, ["cicid"]), "cicid", "gold"))


def duplicate_cicid_survivors(spark: SparkSession, source_root: str) -> DataFrame:
    """For each repeated id in the scoped join: the group size and the surviving row."""
    return quality.duplicate_survivors(scoped_table(spark, source_root), "cicid",
                                       list(gold.SURVIVOR_ORDER),
                                       ["i94port", "arrival_city_name", "input_file"])


def audit_airport_cleaning(spark: SparkSession, source_root: str) -> DataFrame:
    """Raw airport rows and codes that cleaning removed from the lookup."""
    return quality.audit_cleaning(scan_table(spark, source_root, "airport_codes"),
                                  airport_table(spark, source_root), "iata_code")


def audit_arrival_funnel(spark: SparkSession, source_root: str) -> DataFrame:
    """Distinct records left with no filter, after each lookup, after both, and in scope."""
    origins, airports = origin_table(spark, source_root), airport_table(spark, source_root)
    return quality.audit_funnel(staged_arrivals(spark, source_root), origins, airports,
                                gold.scope_origins(origins), gold.scope_airports(airports))


def audit_temperature_coverage(spark: SparkSession, source_root: str) -> DataFrame:
    """Gold route-months whose origin or arrival country has no temperature mean."""
    means = analytics.country_month_temperature(gold_temperature_table(spark, source_root))
    return quality.audit_temperature_coverage(gold_arrival_table(spark, source_root, ROUTE_COLUMNS), means)


def audit_temperature_conflicts(spark: SparkSession, source_root: str) -> DataFrame:
    """State-months with more than one staged reading."""
    return quality.audit_conflicting_readings(staged_temperatures(spark, source_root))


def reconcile_files(spark: SparkSession, source_root: str) -> DataFrame:
    """Per arrival source file: rows read, loaded into gold and dropped."""
    read = staged_arrivals(spark, source_root).select(
        "input_file", file_id(gold.ARRIVALS_DATASET, "input_file").alias("file_id"))
    return quality.reconcile_files(read, gold_arrival_table(spark, source_root, ["file_id"]))


def match_ports_any_key(spark: SparkSession, source_root: str) -> DataFrame:
    """Arrival ports matched to raw airports by IATA code or ident, each airport once."""
    return quality.match_any_key(scan_table(spark, source_root, "arrivals"), "i94port",
                                 scan_table(spark, source_root, "airport_codes"), "iata_code", "ident",
                                 ("iata", "ident"), "ident")


def decode_arrival_dates(spark: SparkSession, source_root: str) -> DataFrame:
    """Arrival and departure dates and the length of stay of every arrival row."""
    return quality.decode_dates(scan_table(spark, source_root, "arrivals"))


def audit_arrival_values(spark: SparkSession, source_root: str) -> DataFrame:
    """Per arrival source file: rows with missing or implausible dates and ages."""
    return quality.audit_arrival_values(staged_arrivals(spark, source_root))


def audit_gold_references(spark: SparkSession, source_root: str) -> DataFrame:
    """Gold keys with no match where they should have one: ports, origins, temperature countries."""
    g = gold_arrival_table(spark, source_root, ["i94port", "origin_country_name", "arrival_country_name"])
    temps = gold_temperature_table(spark, source_root)
    return quality.audit_references(g, {
        "port_in_airports": ("i94port", airport_table(spark, source_root), "canon_iata_code"),
        "origin_in_origins": ("origin_country_name", origin_table(spark, source_root), "canon_country_name"),
        "origin_in_temperatures": ("origin_country_name", temps, "canon_country_name"),
        "arrival_in_temperatures": ("arrival_country_name", temps, "canon_country_name"),
    })


def arrivals_by_visa_mode(spark: SparkSession, source_root: str) -> DataFrame:
    """Gold arrivals per month, origin, visa category and mode of travel."""
    cols = ["year", "month", "origin_country_name", "i94visa", "i94mode"]
    return analytics.arrivals_by_visa_mode(gold_arrival_table(spark, source_root, cols))


def arrivals_by_port_month(spark: SparkSession, source_root: str) -> DataFrame:
    """Arrival rows and distinct records per port, year and month."""
    return quality.rows_by_port_month(staged_arrivals(spark, source_root))


# ---- extracts and transfers ----------------------------------------------------------

#: Default extract window: changes made in 2023, both ends inclusive.
WINDOW_START = dt.datetime(2023, 1, 1)
WINDOW_END = dt.datetime(2023, 12, 31)
#: Default fetch time stamped on converted extracts.
FETCHED_AT = dt.datetime(2024, 6, 1)


def manifest_diff(spark: SparkSession, source_root: str, prefix: str = extract.DEFAULT_PREFIX) -> DataFrame:
    """Each distinct manifest line as new, changed or unchanged against the target listing."""
    return extract.manifest_diff(scan_table(spark, source_root, "blob_manifest"),
                                 scan_table(spark, source_root, "blob_listing"), prefix)


def transfer_targets(spark: SparkSession, source_root: str, prefix: str = extract.DEFAULT_PREFIX) -> DataFrame:
    """Target keys a sync run must copy."""
    return extract.transfer_targets(manifest_diff(spark, source_root, prefix))


def extract_window(spark: SparkSession, source_root: str, start: dt.datetime | None = WINDOW_START,
                   end: dt.datetime | None = WINDOW_END) -> DataFrame:
    """CRM accounts changed within the window, with their scalar fields."""
    return extract.extract_window(scan_table(spark, source_root, "crm_accounts"), "SystemModStamp", start, end)


def flatten_contacts(spark: SparkSession, source_root: str) -> DataFrame:
    """The contacts of every account, one row each."""
    return extract.flatten_children(scan_table(spark, source_root, "crm_accounts"), "Contacts")


def epoch_columns(spark: SparkSession, source_root: str, fetched_at: dt.datetime = FETCHED_AT) -> DataFrame:
    """Account ids with their creation and change times as Unix seconds, and the fetch time."""
    accounts = scan_table(spark, source_root, "crm_accounts").select("Id", "CreatedDate", "SystemModStamp")
    return extract.epoch_columns(accounts, fetched_at)


def export_records(spark: SparkSession, source_root: str, target: str | None = None,
                   fmt: str = "csv") -> DataFrame:
    """Export the windowed extract to ``target`` and return what was written (nothing for an empty extract)."""
    records = extract_window(spark, source_root)
    target = target or fresh_dir(spark, "export")
    if not extract.export_records(records, target, fmt):
        return records.where(F.lit(False))
    return extract.read_export(spark, target, records.schema, fmt)


def export_contact_runs(spark: SparkSession, source_root: str, target: str | None = None, year: int = 2023) -> DataFrame:
    """Export the contacts of changed accounts in one run per month of ``year``; returns all exported contacts."""
    target, accounts = target or fresh_dir(spark, "contact-runs"), scan_table(spark, source_root, "crm_accounts")
    starts = [dt.datetime(year + m // 12, m % 12 + 1, 1) for m in range(13)]
    for start, end in zip(starts, starts[1:]):
        extract.export_contact_run(spark, accounts, target, start, end)
    return extract.exported_contacts(spark, target)


# ---- approximate summaries -----------------------------------------------------------

def approx_distinct_records_by_port(spark: SparkSession, source_root: str) -> DataFrame:
    """Estimated distinct arrival ids per port and month (exact for small groups)."""
    staged = staged_arrivals(spark, source_root)
    return approx.approx_distinct(staged, ["i94port", "year", "month"], "cicid")


def approx_temperature_quantiles(spark: SparkSession, source_root: str) -> DataFrame:
    """Approximate median and 90th percentile of readings per country and calendar month."""
    return approx.approx_quantiles(gold_temperature_table(spark, source_root),
                                   ["canon_country_name", "month"], "average_temp",
                                   {"p50": 0.5, "p90": 0.9})


def approx_top_ports(spark: SparkSession, source_root: str) -> DataFrame:
    """The ten busiest arrival ports and their row counts."""
    return approx.top_counts(scan_table(spark, source_root, "arrivals"), "i94port", 10)


# ---- maintenance -------------------------------------------------------------------

def dedupe_temperatures(spark: SparkSession, source_root: str) -> DataFrame:
    """Gold temperatures with repeated readings removed by fingerprint."""
    return maintenance.dedupe_by_fingerprint(gold_temperature_table(spark, source_root))


def register_lake_tables(spark: SparkSession, source_root: str, lake_root: str | None = None,
                         load_ts: dt.datetime | None = None) -> DataFrame:
    """Gold tables and their logs registered as catalog tables, with row counts queried through SQL."""
    lake = _lake(spark, lake_root)
    load_ts = load_ts or _now()
    gold_arrivals(spark, source_root, lake, load_ts)
    gold_temperatures(spark, source_root, lake, load_ts)
    tables = {}
    for dataset, prefix in ((gold.ARRIVALS_DATASET, "arrival"), (gold.TEMPERATURES_DATASET, "temperature")):
        paths = gold.lake_paths(lake, dataset)
        tables[f"{prefix}_gold"] = paths["data"]
        tables[f"{prefix}_files"] = paths["files"]
        tables[f"{prefix}_loads"] = paths["loads"]
    names = register_tables(spark, tables)
    return spark.sql(" UNION ALL ".join(
        f"SELECT '{n}' AS table_name, count(*) AS rows FROM {n}" for n in names))
