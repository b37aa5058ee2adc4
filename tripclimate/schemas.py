"""Declared schemas of the raw inputs and the column lists of the outputs.

Raw files are read with these schemas instead of inference, so a code such as
``004`` stays text and a scan never runs an extra inference job.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, I, B, TS = (T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(),
                     T.BooleanType(), T.TimestampType())


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


# Arrival record fields in delivery order; whole numbers arrive as doubles.
ARRIVAL_FIELDS = [
    ("cicid", L), ("i94yr", D), ("i94mon", D), ("i94cit", D), ("i94res", D), ("i94port", S),
    ("arrdate", D), ("i94mode", D), ("i94addr", S), ("depdate", D), ("i94bir", D), ("i94visa", D),
    ("count", D), ("dtadfile", S), ("visapost", S), ("occup", S), ("entdepa", S), ("entdepd", S),
    ("entdepu", S), ("matflag", S), ("biryear", D), ("dtaddto", S), ("gender", S), ("insnum", S),
    ("airline", S), ("admnum", D), ("fltno", S), ("visatype", S),
]
ARRIVALS_RAW = _struct(*ARRIVAL_FIELDS, ("source_file", S))

# Typed form of the 28 arrival fields once staged.
ARRIVAL_TYPES = {
    "cicid": "bigint", "i94yr": "int", "i94mon": "int", "i94cit": "int", "i94res": "int",
    "i94port": "string", "arrdate": "int", "i94mode": "int", "i94addr": "string", "depdate": "int",
    "i94bir": "int", "i94visa": "int", "count": "int", "dtadfile": "string", "visapost": "string",
    "occup": "string", "entdepa": "string", "entdepd": "string", "entdepu": "string",
    "matflag": "string", "biryear": "int", "dtaddto": "string", "gender": "string",
    "insnum": "string", "airline": "string", "admnum": "bigint", "fltno": "string",
    "visatype": "string",
}
ARRIVAL_COLUMNS = [name for name, _ in ARRIVAL_FIELDS]

TEMPERATURES_RAW = _struct(("dt", S), ("AverageTemperature", D), ("AverageTemperatureUncertainty", D),
                           ("State", S), ("Country", S))

COUNTRY_CODES_RAW = _struct(("country_name", S), ("country_code2", S), ("country_code3", S),
                            ("country_index", S), ("country_iso", S))

SAS_COUNTRIES_RAW = _struct(("sas_code", I), ("country_name", S), ("sas_status", S),
                            ("country_code2", S))

AIRPORT_CODES_RAW = _struct(("ident", S), ("type", S), ("name", S), ("elevation_ft", I),
                            ("continent", S), ("iso_country", S), ("iso_region", S),
                            ("municipality", S), ("gps_code", S), ("iata_code", S),
                            ("local_code", S), ("coordinates", S))

PORT_PATCHES_RAW = _struct(("ident", S), ("type", S), ("name", S), ("iso_country", S),
                           ("iso_region", S), ("municipality", S), ("iata_code", S),
                           ("coordinates", S))

CITY_DEMOGRAPHICS_RAW = _struct(("city", S), ("state", S), ("median_age", D), ("male_population", L),
                                ("female_population", L), ("total_population", L),
                                ("number_of_veterans", L), ("foreign_born", L),
                                ("average_household_size", D), ("state_code", S), ("race", S),
                                ("race_count", L))

# The demographics file as originally delivered: semicolon-separated, with these headers.
CITY_DEMOGRAPHICS_CSV = _struct(("City", S), ("State", S), ("Median Age", D), ("Male Population", L),
                                ("Female Population", L), ("Total Population", L),
                                ("Number of Veterans", L), ("Foreign-born", L),
                                ("Average Household Size", D), ("State Code", S), ("Race", S),
                                ("Count", L))

BLOB_MANIFEST_RAW = _struct(("name", S), ("key", S), ("size", L))
BLOB_LISTING_RAW = _struct(("key", S), ("size", L), ("last_modified", TS))

CONTACT = _struct(("Id", S), ("FirstName", S), ("LastName", S), ("Email", S), ("Title", S),
                  ("SystemModStamp", TS))
CRM_ACCOUNTS_RAW = _struct(("Id", S), ("Name", S), ("Industry", S), ("BillingCountry", S),
                           ("AnnualRevenue", D), ("IsDeleted", B), ("CreatedDate", TS),
                           ("SystemModStamp", TS),
                           ("Contacts", _struct(("totalSize", I), ("done", B),
                                                ("records", T.ArrayType(CONTACT, True)))))

#: Schema of each raw input table, by table name.
RAW_SCHEMAS = {
    "arrivals": ARRIVALS_RAW,
    "land_temperatures": TEMPERATURES_RAW,
    "country_codes": COUNTRY_CODES_RAW,
    "sas_countries": SAS_COUNTRIES_RAW,
    "airport_codes": AIRPORT_CODES_RAW,
    "port_patches": PORT_PATCHES_RAW,
    "city_demographics": CITY_DEMOGRAPHICS_RAW,
    "blob_manifest": BLOB_MANIFEST_RAW,
    "blob_listing": BLOB_LISTING_RAW,
    "crm_accounts": CRM_ACCOUNTS_RAW,
}

# Output column orders.
STAGED_ARRIVAL_COLUMNS = ARRIVAL_COLUMNS + ["year", "month", "input_file", "birth_year"]
GEOGRAPHY_COLUMNS = ["origin_country_name", "origin_country_code", "arrival_country",
                     "arrival_country_name", "arrival_state_code", "arrival_city_name"]
GOLD_ARRIVAL_COLUMNS = ARRIVAL_COLUMNS + ["birth_year", "year", "month", "file_id"] + GEOGRAPHY_COLUMNS

STAGED_TEMPERATURE_COLUMNS = ["dt", "average_temp", "average_temp_uncertainty", "state_name",
                              "country_name", "id", "timestamp", "input_file",
                              "canon_country_name", "year", "month", "original_year"]
GOLD_TEMPERATURE_COLUMNS = ["id", "dt", "average_temp", "average_temp_uncertainty", "state_name",
                            "timestamp", "year", "month", "country_name", "canon_country_name",
                            "file_id"]

AIRPORT_LOOKUP_COLUMNS = ["ident", "type", "name", "elevation_ft", "continent", "iso_country",
                          "iso_region", "city_name", "gps_code", "iata_code", "local_code",
                          "coordinates", "state_code", "country_code2", "latitude", "longitude",
                          "canon_iata_code", "country_name", "country_code3"]

CRM_SCALAR_COLUMNS = ["Id", "Name", "Industry", "BillingCountry", "AnnualRevenue", "IsDeleted",
                      "CreatedDate", "SystemModStamp"]

FILE_LOG_COLUMNS = ["input_file", "dataset", "file_id", "file_name"]
LOAD_LOG_COLUMNS = ["file_id", "loaded_at", "reason"]
LOAD_PARTITION_COLUMNS = ["load_year", "load_month", "load_day", "load_hour"]
