"""Published lookups: origin codes, countries, airports and city demographics.

The lookups are small and keep their size as the arrivals grow, so the gold
job broadcasts them; they are published as single Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripclimate.functions.columns import (canonical_country, canonical_upper, fallback_key,
                                           is_closed, split_coordinates, split_region)
from tripclimate.operators.tables import (asc_nulls_last, exclude_sentinel,
                                          keep_first, patch_lookup, rename_columns)
from tripclimate.schemas import AIRPORT_LOOKUP_COLUMNS, RAW_SCHEMAS
from tripclimate.sources.scans import scan_table
from tripclimate.sources.sinks import sink_jdbc, sink_parquet

# Status of an origin code that no longer exists.
DEFUNCT = "DEFUNCT"
# Columns that only break ties between airport rows sharing code, openness, city and ident.
AIRPORT_TIE_BREAK = ("country_name", "country_code3", "type", "name", "elevation_ft", "continent",
                     "iso_country", "iso_region", "gps_code", "iata_code", "local_code",
                     "coordinates")
# IATA code used in the airport list for "no code".
NO_IATA_CODE = "0"


def origin_lookup(src: DataFrame, raw: bool = False) -> DataFrame:
    """Numeric origin codes with a canonical country name.

    Rows whose status is ``DEFUNCT`` or missing are dropped. ``raw=True`` returns
    the source as it is, the list the coverage audit measures against.
    """
    if raw:
        return src
    return (exclude_sentinel(src, "sas_status", DEFUNCT)
            .withColumn("canon_country_name", canonical_country("country_name")))


def country_lookup(src: DataFrame) -> DataFrame:
    """Country names and ISO codes, plus their upper-cased canonical forms."""
    return src.withColumns({
        "canon_country_name": canonical_upper("country_name"),
        "canon_country_code2": canonical_upper("country_code2"),
        "canon_country_code3": canonical_upper("country_code3"),
    })


def parse_airports(src: DataFrame, ident_fallback: bool = False, coordinate_order: str = "lat_lon") -> DataFrame:
    """Airports with region, coordinates and city parsed, before the country join.

    Rows without a usable IATA code (NULL or ``'0'``) are dropped. With
    ``ident_fallback`` a NULL code is kept and ``canon_iata_code`` falls back to
    the airport's ``ident``.
    """
    if ident_fallback:
        kept = src.where(F.col("iata_code").isNull() | (F.col("iata_code") != NO_IATA_CODE))
    else:
        kept = exclude_sentinel(src, "iata_code", NO_IATA_CODE)
    country, state = split_region("iso_region")
    latitude, longitude = split_coordinates("coordinates", coordinate_order)
    return (rename_columns(kept, {"municipality": "city_name"})
            .withColumns({"state_code": state, "country_code2": country,
                          "latitude": latitude, "longitude": longitude,
                          "canon_iata_code": fallback_key("iata_code", "ident")}))


def airport_lookup(src: DataFrame, countries: DataFrame, ident_fallback: bool = False,
                   coordinate_order: str = "lat_lon") -> DataFrame:
    """One airport per IATA code, with region, coordinates and country attached.

    The country comes from an inner join on the exact two-letter code, so
    airports in unknown countries drop out. Among rows sharing a code, an open
    airport wins over a closed one, then the smallest city name (NULLs last),
    then the smallest ``ident``. ``coordinate_order="lon_lat"`` reads the first
    coordinate as the longitude.
    """
    parsed = parse_airports(src, ident_fallback, coordinate_order)
    dims = countries.select("country_code2", "country_name", "country_code3")
    joined = parsed.join(dims, "country_code2", "inner")
    best = keep_first(joined, ["canon_iata_code"], [
        is_closed(F.col("type")).asc(), asc_nulls_last("city_name"), asc_nulls_last("ident"),
        *[asc_nulls_last(c) for c in AIRPORT_TIE_BREAK]])
    return best.select(*AIRPORT_LOOKUP_COLUMNS)


def patched_airport_lookup(airports: DataFrame, patches: DataFrame) -> DataFrame:
    """The airport lookup plus hand-listed ports whose IATA code it lacks.

    Patch rows get their city and region-derived codes like any airport; the
    columns they do not carry stay NULL.
    """
    country, state = split_region("iso_region")
    extra = (rename_columns(patches, {"municipality": "city_name"})
             .withColumns({"state_code": state, "country_code2": country,
                           "canon_iata_code": F.col("iata_code")}))
    return patch_lookup(airports, extra, "iata_code")


def extended_airport_lookup(airports: DataFrame, patches: DataFrame, countries: DataFrame) -> DataFrame:
    """The airport lookup plus hand-listed ports it lacks, cleaned by the lookup's own rules.

    Unlike :func:`patched_airport_lookup`, listed ports get their country, drop out without
    one, and are reduced to one per code.
    """
    missing = {f.name: F.lit(None).cast(f.dataType) for f in RAW_SCHEMAS["airport_codes"]
               if f.name not in patches.columns}
    return patch_lookup(airports, airport_lookup(patches.withColumns(missing), countries), "canon_iata_code")


def city_demographics(src: DataFrame) -> DataFrame:
    """US city demographics under their published column names; values unchanged."""
    renamed = rename_columns(src, {
        "state": "state_name", "number_of_veterans": "veterans_population",
        "average_household_size": "avg_household_size", "race_count": "count",
        # Headers of the original semicolon-separated file.
        "City": "city", "State": "state_name", "Median Age": "median_age",
        "Male Population": "male_population", "Female Population": "female_population",
        "Total Population": "total_population", "Number of Veterans": "veterans_population",
        "Foreign-born": "foreign_born", "Average Household Size": "avg_household_size",
        "State Code": "state_code", "Race": "race", "Count": "count",
    })
    return renamed.select("city", "state_name", "median_age", "male_population",
                          "female_population", "total_population", "veterans_population",
                          "foreign_born", "avg_household_size", "state_code", "race", "count")


def sas_iso_crosswalk(origins: DataFrame, countries: DataFrame) -> DataFrame:
    """Map each origin code to ISO codes by canonical country name.

    A code whose name matches no country appears once with NULL codes; a name
    listed under several codes gives one row per code.
    """
    dims = countries.select(canonical_upper("country_name").alias("_name"),
                            "country_code2", "country_code3")
    joined = origins.select("sas_code", "canon_country_name").join(
        dims, F.col("canon_country_name") == F.col("_name"), "left")
    return joined.select("sas_code", "canon_country_name", "country_code2", "country_code3")


def build_lookups(spark: SparkSession, source_root: str, ident_fallback: bool = False) -> dict:
    """Origin, country and airport lookups built from the raw tables under ``source_root``."""
    countries = country_lookup(scan_table(spark, source_root, "country_codes"))
    return {
        "sas_countries": origin_lookup(scan_table(spark, source_root, "sas_countries")),
        "country_codes": countries,
        "airport_codes": airport_lookup(scan_table(spark, source_root, "airport_codes"),
                                        scan_table(spark, source_root, "country_codes"),
                                        ident_fallback),
    }


def publish_lookups(spark: SparkSession, source_root: str, target: str,
                    jdbc_url: str | None = None, jdbc_properties: dict | None = None) -> dict:
    """Build the three lookups and replace their Parquet tables under ``target``.

    With ``jdbc_url`` each is also copied to a database table of the same name.
    Returns the published paths by lookup name.
    """
    paths = {}
    for name, df in build_lookups(spark, source_root).items():
        path = f"{target.rstrip('/')}/{name}"
        sink_parquet(df, path)
        if jdbc_url:
            sink_jdbc(spark.read.parquet(path), jdbc_url, name, properties=jdbc_properties)
        paths[name] = path
    return paths


# DuckDB statements that state the published lookups over the raw tables.
ORIGIN_LOOKUP_SQL = """
SELECT sas_code, country_name, sas_status, country_code2,
       upper(split_part(country_name, ',', 1)) AS canon_country_name
FROM sas_countries
WHERE sas_status <> 'DEFUNCT'
"""

COUNTRY_LOOKUP_SQL = """
SELECT country_name, country_code2, country_code3, country_index, country_iso,
       upper(country_name) AS canon_country_name, upper(country_code2) AS canon_country_code2,
       upper(country_code3) AS canon_country_code3
FROM country_codes
"""

AIRPORT_LOOKUP_SQL = rf"""
WITH parsed AS (
  SELECT ident, type, name, elevation_ft, continent, iso_country, iso_region,
         municipality AS city_name, gps_code, iata_code, local_code, coordinates,
         upper(regexp_extract(iso_region, '(\w*)-(\w*)', 2)) AS state_code,
         upper(regexp_extract(iso_region, '(\w*)-(\w*)', 1)) AS country_code2,
         TRY_CAST(trim(split_part(coordinates, ',', 1)) AS DOUBLE) AS latitude,
         TRY_CAST(trim(CASE WHEN strpos(coordinates, ',') > 0
                            THEN substr(coordinates, strpos(coordinates, ',') + 1) END) AS DOUBLE) AS longitude,
         iata_code AS canon_iata_code
  FROM airport_codes
  WHERE iata_code <> '0'
), joined AS (
  SELECT p.*, c.country_name, c.country_code3
  FROM parsed p JOIN country_codes c ON p.country_code2 = c.country_code2
), ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY canon_iata_code
           ORDER BY coalesce(type = 'closed', false), city_name ASC NULLS LAST, ident ASC NULLS LAST,
                    {", ".join(c + " ASC NULLS LAST" for c in AIRPORT_TIE_BREAK)}) AS rn
  FROM joined
)
SELECT ident, type, name, elevation_ft, continent, iso_country, iso_region, city_name, gps_code,
       iata_code, local_code, coordinates, state_code, country_code2, latitude, longitude,
       canon_iata_code, country_name, country_code3
FROM ranked WHERE rn = 1
"""

CITY_DEMOGRAPHICS_SQL = """
SELECT city, state AS state_name, median_age, male_population, female_population, total_population,
       number_of_veterans AS veterans_population, foreign_born,
       average_household_size AS avg_household_size, state_code, race, race_count AS count
FROM city_demographics
"""

PATCHED_AIRPORT_LOOKUP_SQL = rf"""
WITH lookup AS ({AIRPORT_LOOKUP_SQL})
SELECT ident, type, name, iso_country, iso_region, city_name, iata_code, coordinates,
       state_code, country_code2
FROM lookup
UNION ALL
SELECT ident, type, name, iso_country, iso_region, municipality AS city_name, iata_code, coordinates,
       upper(regexp_extract(iso_region, '(\w*)-(\w*)', 2)) AS state_code,
       upper(regexp_extract(iso_region, '(\w*)-(\w*)', 1)) AS country_code2
FROM port_patches
WHERE iata_code NOT IN (SELECT iata_code FROM lookup)
"""

_PORTS_AS_AIRPORTS = """(SELECT *, NULL::INTEGER AS elevation_ft, NULL::VARCHAR AS continent, NULL::VARCHAR AS gps_code,
                         NULL::VARCHAR AS local_code FROM port_patches)"""

EXTENDED_AIRPORT_LOOKUP_SQL = f"""
WITH lookup AS ({AIRPORT_LOOKUP_SQL}),
listed AS ({AIRPORT_LOOKUP_SQL.replace("FROM airport_codes", "FROM " + _PORTS_AS_AIRPORTS)})
SELECT * FROM lookup UNION ALL BY NAME
SELECT * FROM listed WHERE canon_iata_code NOT IN (SELECT canon_iata_code FROM lookup)
"""

SAS_ISO_CROSSWALK_SQL = f"""
WITH origins AS ({ORIGIN_LOOKUP_SQL})
SELECT o.sas_code, o.canon_country_name, c.country_code2, c.country_code3
FROM origins o LEFT JOIN country_codes c ON upper(c.country_name) = o.canon_country_name
"""
