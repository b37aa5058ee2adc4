"""Small hand-built tables for the rules that are easy to get wrong."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Row
from pyspark.sql import functions as F

from tripclimate.functions.columns import (canonical_country, classify_direction, leading_integer,
                                           row_fingerprint, sas_date, split_coordinates, split_region)
from tripclimate.operators.tables import explode_keys
from tripclimate.plans import gold, lookups, quality, staging
from tripclimate.schemas import (AIRPORT_CODES_RAW, ARRIVALS_RAW, COUNTRY_CODES_RAW, SAS_COUNTRIES_RAW,
                                 TEMPERATURES_RAW)


def one(df, col):
    return [r[col] for r in df.collect()]


def test_leading_integer(spark):
    df = spark.createDataFrame([("1979.0",), ("abc",), (None,), ("-1.0",)], "v string")
    assert one(df.select(leading_integer("v").alias("x")), "x") == [1979, None, None, None]


def test_sas_date(spark):
    df = spark.createDataFrame([(20545.0,), (0.0,), (None,)], "v double")
    assert one(df.select(sas_date("v").alias("d")), "d") == [dt.date(2016, 4, 1), dt.date(1960, 1, 1), None]


def test_fingerprint_is_null_aware(spark):
    df = spark.createDataFrame([("a", None, "b"), ("a", "b", None), ("a", None, "b")], "x string, y string, z string")
    ids = one(df.select(row_fingerprint("x", "y", "z").alias("id")), "id")
    assert ids[0] == ids[2] and ids[0] != ids[1]


def test_region_and_country_names(spark):
    df = spark.createDataFrame([("US-U-A", "China, Rep. of"), ("US", "Peru"), ("us-ca", None)], "r string, n string")
    c, s = split_region("r")
    rows = df.select(c.alias("c"), s.alias("s"), canonical_country("n").alias("n")).collect()
    assert [(r.c, r.s, r.n) for r in rows] == [("US", "U", "CHINA"), ("", "", "PERU"), ("US", "CA", None)]


def test_coordinates(spark):
    df = spark.createDataFrame([("1.5, 2.5",), ("1.5,2.5",), ("junk",), ("",), ("3, 4, 5",)], "c string")
    lat, lon = split_coordinates("c")
    rows = df.select(lat.alias("a"), lon.alias("b")).collect()
    assert [(r.a, r.b) for r in rows] == [(1.5, 2.5), (1.5, 2.5), (None, None), (None, None), (3.0, None)]


def test_direction_labels(spark):
    df = spark.createDataFrame([(20.0, 10.0), (10.0, 10.0), (None, 10.0), (5.0, 10.0)], "o double, a double")
    loose = one(df.select(classify_direction("o", "a").alias("d")), "d")
    strict = one(df.select(classify_direction("o", "a", strict=True).alias("d")), "d")
    assert loose == ["to-cooler-temp", "to-warmer-temp", "to-warmer-temp", "to-warmer-temp"]
    assert strict == ["to-cooler-temp", "same-temp", None, "to-warmer-temp"]


def test_shift_once_and_start_year(spark):
    raw = spark.createDataFrame([("1996-05-01", 1.0, 0.1, "S", "Peru", "f"),
                                 ("1997-05-01", 2.0, 0.1, "S", "Peru", "f"),
                                 ("05/01/1999", 3.0, 0.1, "S", "Peru", "f")],
                                TEMPERATURES_RAW.add("input_file", "string"))
    staged = staging.stage_temperatures(raw).collect()
    assert [(r.year, r.original_year) for r in staged] == [(2001, 1997)]


def _airports(spark, rows):
    return spark.createDataFrame(rows, AIRPORT_CODES_RAW)


def _countries(spark):
    return spark.createDataFrame([("United States", "US", "USA", "001", "ISO 3166-2:US")], COUNTRY_CODES_RAW)


def test_airport_cleaning_rules(spark):
    base = dict(name="n", elevation_ft=1, continent="NA", iso_country="US", iso_region="US-CA",
                gps_code=None, local_code=None, coordinates="1, 2")
    rows = [
        Row(ident="A1", type="closed", municipality="Alpha", iata_code="AAA", **base),
        Row(ident="A2", type=None, municipality="Zulu", iata_code="AAA", **base),
        Row(ident="B1", type="large_airport", municipality=None, iata_code="BBB", **base),
        Row(ident="B2", type="large_airport", municipality="Beta", iata_code="BBB", **base),
        Row(ident="C1", type="large_airport", municipality="x", iata_code="0", **base),
        Row(ident="D1", type="large_airport", municipality="x", iata_code=None, **base),
    ]
    df = _airports(spark, [tuple(r[f.name] for f in AIRPORT_CODES_RAW.fields) for r in rows])
    out = {r.iata_code: r.ident for r in lookups.airport_lookup(df, _countries(spark)).collect()}
    assert out == {"AAA": "A2", "BBB": "B2"}
    fallback = lookups.airport_lookup(df, _countries(spark), ident_fallback=True).collect()
    assert sorted(r.canon_iata_code for r in fallback) == ["AAA", "BBB", "D1"]


def _arrival(cicid, port, source="f1", cit=101.0):
    values = {f.name: None for f in ARRIVALS_RAW.fields}
    values.update(cicid=cicid, i94yr=2016.0, i94mon=4.0, i94cit=cit, i94port=port, arrdate=20545.0,
                  source_file=source)
    return tuple(values[f.name] for f in ARRIVALS_RAW.fields)


def test_survivor_prefers_a_city_and_the_arrival_country(spark):
    base = dict(name="n", elevation_ft=1, continent="NA", gps_code=None, local_code=None, coordinates="1, 2",
                type="large_airport")
    rows = [Row(ident="X", iso_country="US", iso_region="US-CA", municipality=None, iata_code="NOC", **base),
            Row(ident="Y", iso_country="US", iso_region="US-CA", municipality="Town", iata_code="CTY", **base),
            Row(ident="Z", iso_country="CA", iso_region="CA-ON", municipality="Aaa", iata_code="CAN", **base)]
    airports = _airports(spark, [tuple(r[f.name] for f in AIRPORT_CODES_RAW.fields) for r in rows])
    countries = spark.createDataFrame([("United States", "US", "USA", "001", "x"),
                                       ("Canada", "CA", "CAN", "002", "y")], COUNTRY_CODES_RAW)
    origins = lookups.origin_lookup(spark.createDataFrame([(101, "INDIA", "ACTIVE", "IN")], SAS_COUNTRIES_RAW))
    arrivals = spark.createDataFrame([_arrival(1, "NOC"), _arrival(1, "CTY"), _arrival(2, "CAN"),
                                      _arrival(2, "NOC")], ARRIVALS_RAW)
    out = gold.gold_arrivals(staging.stage_arrivals(arrivals), origins,
                             lookups.airport_lookup(airports, countries)).collect()
    assert sorted((r.cicid, r.i94port) for r in out) == [(1, "CTY"), (2, "NOC")]


def test_origin_lookup_drops_defunct_and_unknown_status(spark):
    src = spark.createDataFrame([(1, "CHINA, PRC", "ACTIVE", "CN"), (2, "OLD", "DEFUNCT", None),
                                 (3, "INVALID: X", None, None), (4, "China", "ACTIVE", "CN")], SAS_COUNTRIES_RAW)
    out = lookups.origin_lookup(src).orderBy("sas_code").collect()
    assert [(r.sas_code, r.canon_country_name) for r in out] == [(1, "CHINA"), (4, "CHINA")]


def test_coverage_counts_fan_out_separately(spark):
    fact = spark.createDataFrame([("A",), ("B",), (None,)], "k string")
    dim = spark.createDataFrame([("A",), ("A",)], "k2 string")
    r = quality.audit_join_coverage(fact, dim, "k", "k2").first()
    assert (r.total_rows, r.matched_rows, r.unmatched_rows, r.joined_rows) == (3, 1, 2, 2)


def test_either_key_match_counts_an_airport_once(spark):
    dim = spark.createDataFrame([("JFK", "JFK"), ("KXX", "AAA"), ("LLL", None)], "ident string, iata_code string")
    out = explode_keys(dim, "iata_code", "ident", ("iata", "ident")).collect()
    assert sorted((r.ident, r.match_key, r.matched_on) for r in out) == [
        ("JFK", "JFK", "both"), ("KXX", "AAA", "iata"), ("KXX", "KXX", "ident"), ("LLL", "LLL", "ident")]


def test_duplicate_survivors_match_the_window_rule(spark):
    scoped = spark.createDataFrame([(1, "B", None, "f2"), (1, "A", "City", "f3"), (1, "C", "City", "f1"),
                                    (2, "A", None, "f1"), (3, "X", None, "f1"), (3, "W", None, "f1")],
                                   "cicid long, i94port string, arrival_city_name string, input_file string")
    out = quality.duplicate_survivors(scoped, "cicid", list(gold.SURVIVOR_ORDER),
                                      ["i94port", "arrival_city_name", "input_file"]).collect()
    assert [(r.cicid, r.group_size, r.i94port, r.input_file) for r in out] == [(1, 3, "C", "f1"), (3, 2, "W", "f1")]


def test_left_enrichment_keeps_unmatched_arrivals(spark):
    origins = lookups.origin_lookup(spark.createDataFrame([(101, "INDIA", "ACTIVE", "IN")], SAS_COUNTRIES_RAW))
    base = dict(name="n", elevation_ft=1, continent="NA", gps_code=None, local_code=None, coordinates="1, 2",
                type="large_airport", iso_country="US", iso_region="US-CA", municipality="Town")
    airports = lookups.airport_lookup(
        _airports(spark, [tuple({**base, "ident": "X", "iata_code": "AAA"}[f.name] for f in AIRPORT_CODES_RAW.fields)]),
        _countries(spark))
    arrivals = staging.stage_arrivals(spark.createDataFrame(
        [_arrival(1, "AAA"), _arrival(2, "ZZZ"), _arrival(3, "AAA", cit=999.0)], ARRIVALS_RAW))
    left = gold.enriched_arrivals(arrivals, origins, airports).collect()
    assert sorted((r.cicid, r.origin_country_name, r.arrival_city_name) for r in left) == [
        (1, "INDIA", "Town"), (2, "INDIA", None), (3, None, "Town")]
    inner = gold.enriched_arrivals(arrivals, origins, airports, "inner").collect()
    assert [r.cicid for r in inner] == [1]
    files = gold.file_log(arrivals, "immigration")
    with_ids = gold.attach_lineage(arrivals, files)
    assert "input_file" not in with_ids.columns and with_ids.where("file_id IS NULL").count() == 0


def test_city_nulls_first_option_restores_plain_ascending_order(spark):
    from tripclimate.plans.gold import survivor_order
    from tripclimate.operators.tables import keep_first
    rows = spark.createDataFrame([(1, None, "f1", "A"), (1, "Town", "f1", "B")],
                                 "cicid long, arrival_city_name string, input_file string, i94port string")
    last = keep_first(rows, ["cicid"], survivor_order(["cicid"])).first()
    first = keep_first(rows, ["cicid"], survivor_order(["cicid"], city_nulls_first=True)).first()
    assert (last.i94port, first.i94port) == ("B", "A")


def test_semicolon_demographics_file(spark, scratch):
    from tripclimate.schemas import CITY_DEMOGRAPHICS_CSV
    from tripclimate.sources.scans import scan_delimited
    path = f"{scratch}/cities.csv"
    with open(path, "w") as f:
        # Two made-up cities in the original semicolon layout.
        f.write("City;State;Median Age;Male Population;Female Population;Total Population;Number of Veterans;"
                "Foreign-born;Average Household Size;State Code;Race;Count\n")
        f.write("Springfield;Ohio;35.5;100;110;210;5;7;2.5;OH;Asian;30\n")
        f.write("Shelbyville;Ohio;40.0;;;90;;;2.1;OH;White;60\n")
    out = lookups.city_demographics(scan_delimited(spark, path, CITY_DEMOGRAPHICS_CSV)).orderBy("city").collect()
    assert [(r.city, r.state_name, r.total_population, r.male_population, r["count"]) for r in out] == [
        ("Shelbyville", "Ohio", 90, None, 60), ("Springfield", "Ohio", 210, 100, 30)]


def test_coordinate_order_option(spark):
    lat, lon = split_coordinates(F.lit("1.5, 2.5"), order="lon_lat")
    r = spark.range(1).select(lat.alias("a"), lon.alias("b")).first()
    assert (r.a, r.b) == (2.5, 1.5)


def test_flagship_directions_for_known_april_2016_means(spark):
    from tripclimate.plans import analytics
    # Country means of April 2016 and the directions they must give.
    means = {"AUSTRALIA": 18.705875, "INDIA": 25.460470588235296, "BRAZIL": 25.19325,
             "CHINA": 14.182548387096777, "CANADA": -1.04, "UNITED STATES": 12.007411764705878}
    gold_rows = spark.createDataFrame([(2016, 4, o, "UNITED STATES") for o in means if o != "UNITED STATES"],
                                      "year int, month int, origin_country_name string, arrival_country_name string")
    temps = spark.createDataFrame([(c, 2016, 4, t) for c, t in means.items()],
                                  "canon_country_name string, year int, month int, average_temp double")
    out = {r.origin_country_name: (r.origin_temp, r.arrival_temp, r.direction)
           for r in analytics.temperature_direction(gold_rows, temps).collect()}
    assert out == {
        "AUSTRALIA": (18.705875, 12.007411764705878, "to-cooler-temp"),
        "INDIA": (25.460470588235296, 12.007411764705878, "to-cooler-temp"),
        "BRAZIL": (25.19325, 12.007411764705878, "to-cooler-temp"),
        "CHINA": (14.182548387096777, 12.007411764705878, "to-cooler-temp"),
        "CANADA": (-1.04, 12.007411764705878, "to-warmer-temp"),
    }


def test_repeated_keys_within_a_subset(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (2, "c"), (3, None)], "k int, g string")
    out = quality.audit_repeated_keys({"all": df, "copy": df}, "k", where=F.col("g") != "c").collect()
    assert [(r.stage, r.repeated_keys, r.surplus_rows) for r in out] == [("all", 1, 1), ("copy", 1, 1)]
