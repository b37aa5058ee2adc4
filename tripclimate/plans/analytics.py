"""Climate analytics over the gold tables.

The flagship asks, per month and route, whether travellers went to a cooler or
a warmer country. Monthly country means are small (countries x months), so
they are joined by broadcast; routes are reduced with a partial aggregate
before any join, so the arrivals themselves are never shuffled by country,
a key on which every arrival in scope has the same value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripclimate.functions.columns import TRAVEL_MODES, VISA_CATEGORIES, classify_direction, decode, sas_date
from tripclimate.operators.tables import save_table
from tripclimate.schemas import GOLD_ARRIVAL_COLUMNS

ROUTE = ["year", "month", "origin_country_name", "arrival_country_name"]


def country_month_temperature(temps: DataFrame) -> DataFrame:
    """Mean of non-NULL readings per canonical country, year and month.

    Repeated readings count each time; a month with only NULL readings has a
    NULL mean and zero readings. Names group exactly, spaces and case included.
    """
    return (temps.groupBy("canon_country_name", "year", "month")
            .agg(F.avg("average_temp").alias("avg_temp"),
                 F.count("average_temp").alias("readings")))


def _means(m: DataFrame, role: str) -> DataFrame:
    return m.select(F.col("canon_country_name").alias(f"_{role}_name"),
                    F.col("year").alias(f"_{role}_year"), F.col("month").alias(f"_{role}_month"),
                    F.col("avg_temp").alias(f"{role}_temp"))


def attach_temperatures(df: DataFrame, temps: DataFrame, stored: bool = False) -> DataFrame:
    """Add ``origin_temp`` and ``arrival_temp``: the country means of the row's month.

    Both are left joins against the same means, so no row is lost when a mean is
    missing. ``stored=True`` (for a large ``df``, such as every gold arrival)
    stores the means first, so that Spark sees how small they are and broadcasts them: every
    arrival in scope has the same arrival country, so a shuffle join on country would send all
    rows of a month to one task. For a ``df`` already reduced to routes, the planner
    picks the join from runtime sizes.
    """
    means = country_month_temperature(temps)
    if stored:
        means = save_table(means, "country-means")
    out = df
    for role in ("origin", "arrival"):
        means_role = _means(means, role)
        cond = ((F.col(f"{role}_country_name") == F.col(f"_{role}_name"))
                & (F.col("year") == F.col(f"_{role}_year"))
                & (F.col("month") == F.col(f"_{role}_month")))
        out = out.join(means_role, cond, "left").drop(f"_{role}_name", f"_{role}_year", f"_{role}_month")
    return out


def route_months(gold: DataFrame) -> DataFrame:
    """Gold arrivals per distinct route and month."""
    return gold.groupBy(*ROUTE).agg(F.count(F.lit(1)).alias("arrivals"))


def temperature_direction(gold: DataFrame, temps: DataFrame, strict: bool = False) -> DataFrame:
    """Per month and route: both country means and the direction of travel.

    ``strict=False`` labels equal or missing means ``to-warmer-temp``;
    ``strict=True`` labels equal means ``same-temp`` and missing ones NULL.
    """
    routes = route_months(gold).drop("arrivals")
    with_temps = attach_temperatures(routes, temps)
    return with_temps.select(
        "year", "month", "origin_country_name", "origin_temp", "arrival_country_name",
        "arrival_temp",
        classify_direction("origin_temp", "arrival_temp", strict).alias("direction"))


def arrivals_with_temperatures(gold: DataFrame, temps: DataFrame) -> DataFrame:
    """Every gold arrival beside its origin and arrival country means for that month."""
    return attach_temperatures(gold, temps, stored=True).select(*GOLD_ARRIVAL_COLUMNS, "origin_temp",
                                                                   "arrival_temp")


def route_monthly_volume(gold: DataFrame, temps: DataFrame) -> DataFrame:
    """Arrivals per route and month with ``arrival_temp - origin_temp``."""
    with_temps = attach_temperatures(route_months(gold), temps)
    return with_temps.select(*ROUTE, "arrivals",
                             (F.col("arrival_temp") - F.col("origin_temp")).alias("temp_diff"))


def temperature_anomalies(means: DataFrame) -> DataFrame:
    """Country-month means less the country's usual temperature in that calendar month.

    The usual temperature is the mean over all years with readings, each year counting once.
    """
    usual = F.avg("avg_temp").over(Window.partitionBy("canon_country_name", "month"))
    return means.select("canon_country_name", "year", "month", (F.col("avg_temp") - usual).alias("anomaly"))


def travel_by_anomaly(gold: DataFrame, temps: DataFrame) -> DataFrame:
    """Arrivals per route and month beside how unusually warm both countries were (NULL if unknown)."""
    anomalies, out = temperature_anomalies(country_month_temperature(temps)), route_months(gold)
    for role in ("origin", "arrival"):
        own = anomalies.select(F.col("canon_country_name").alias(f"{role}_country_name"), "year", "month",
                               F.col("anomaly").alias(f"{role}_anomaly"))
        out = out.join(own, [f"{role}_country_name", "year", "month"], "left")
    return out.select(*ROUTE, "arrivals", "origin_anomaly", "arrival_anomaly")


def overstays_by_origin(gold: DataFrame) -> DataFrame:
    """Per origin country and class of admission: departures after the date admitted until.

    Only eight digits (MMddyyyy) that name a real day are a date; other values, such as
    ``D/S`` for stays without a fixed end, count among ``arrivals`` alone.
    """
    until = F.when(F.col("dtaddto").rlike(r"\A[0-9]{8}\z"), F.expr("try_to_date(dtaddto, 'MMddyyyy')"))
    over = F.date_diff(sas_date("depdate"), F.col("until"))
    return (gold.withColumn("until", until).groupBy("origin_country_name", "visatype")
            .agg(F.count("*").alias("arrivals"), F.count("until").alias("dated_arrivals"),
                 F.count_if(over > 0).alias("late_departures"),
                 F.count_if(F.col("until").isNotNull() & F.col("depdate").isNull()).alias("no_departure"),
                 F.max(F.when(over > 0, over)).alias("max_days_over")))


def visitors_by_day(gold: DataFrame) -> DataFrame:
    """Per origin country and day, from its first to its last movement: arrived, departed, present, open stays.

    A stay without a departure, or with one before the arrival, is open: it counts on the day it
    begins and nowhere else. Stays meet as counts per pair of days, so hardly any rows are shuffled.
    """
    left = F.when(F.col("depdate") >= F.col("arrdate"), F.col("depdate"))
    stays = (gold.where(F.col("arrdate").isNotNull()).groupBy("origin_country_name", "arrdate", left.alias("left"))
             .agg(F.count("*").alias("n")))
    closed, none = F.col("left").isNotNull(), F.lit(0).cast("long")

    def move(day, arrived, departed, still_open):
        return F.struct(F.col(day).alias("d"), arrived.alias("arrived"), departed.alias("departed"), still_open.alias("open_stays"))

    moves = F.array(move("arrdate", F.when(closed, F.col("n")).otherwise(none), none, F.when(closed, none).otherwise(F.col("n"))),
                    move("left", none, F.col("n"), none))
    country, sums = "origin_country_name", ["arrived", "departed", "open_stays"]
    per_day = (stays.select(country, F.inline(moves)).where(F.col("d").isNotNull())
               .groupBy(country, "d").agg(*(F.sum(c).alias(c) for c in sums)))
    # the days between two movements follow the earlier one
    upcoming = F.lead("d").over(Window.partitionBy(country).orderBy("d"))
    running = F.sum(F.col("arrived") - F.col("departed")).over(Window.partitionBy(country).orderBy("d"))
    filled = (per_day.withColumns({"present": running, "upcoming": upcoming})
              .withColumn("today", F.explode(F.sequence("d", F.coalesce(F.col("upcoming") - 1, F.col("d"))))))
    own = F.col("today") == F.col("d")
    return filled.select(country, sas_date("today").alias("day"), *(F.when(own, F.col(c)).otherwise(none).alias(c) for c in sums[:2]),
                         "present", F.when(own, F.col("open_stays")).otherwise(none).alias("open_stays"))


def temperature_effect(volume: DataFrame) -> DataFrame:
    """Least-squares effect of a degree of temperature difference on ln(arrivals), with its standard error.

    Every route and every month of a year has a level of its own. Tasks take out the level of each
    of their routes and add up what is left per month; only those sums, whose size depends on the
    number of months, are solved together. ``effect`` is NULL if the levels alone determine the
    differences, ``std_error`` also without degrees of freedom.
    """
    spark, route = volume.sparkSession, ["origin_country_name", "arrival_country_name"]
    known = save_table(volume.where(F.col("temp_diff").isNotNull()).select(
        F.concat_ws("|", *route).alias("route"), (F.col("year") * 12 + F.col("month")).alias("t"),
        F.log("arrivals").alias("y"), F.col("temp_diff").alias("x")), "route-months")
    months = np.array(sorted(r.t for r in known.select("t").distinct().collect()), np.int64)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"route": [], "t": [], "y": [], "x": []}), *batches])
        code, names = pd.factorize(rows["route"])
        t, here = np.searchsorted(months, rows["t"].to_numpy(np.int64)), np.zeros((len(names), len(months)))
        here[code, t] = 1
        size = here.sum(axis=1)
        x, y = (v - (np.bincount(code, v, len(names)) / size)[code] for v in (rows["x"].to_numpy(float), rows["y"].to_numpy(float)))
        gram = np.diag(here.sum(axis=0)) - here.T @ (here / size[:, None])
        by_month = [np.bincount(t, v, len(months)) for v in (x, y)]
        sums = [len(rows), len(names), x @ x, x @ y, y @ y, (rows["x"].to_numpy(float) ** 2).sum()]
        yield pd.DataFrame({"sums": [np.concatenate([sums, *by_month, gram.ravel()])]})

    parts = known.repartition("route").mapInPandas(add_up, "sums array<double>").toLocalIterator()
    total = sum((np.array(p.sums) for p in parts), np.zeros(6 + 2 * len(months) + len(months) ** 2))
    n, routes, xx, xy, yy, scale = total[:6].tolist()
    of_x, of_y = total[6:6 + 2 * len(months)].reshape(2, -1)
    gram = total[6 + 2 * len(months):].reshape(len(months), len(months))
    inverse = np.linalg.pinv(gram, rcond=1e-10, hermitian=True)
    xx, xy, yy = xx - of_x @ inverse @ of_x, xy - of_x @ inverse @ of_y, yy - of_y @ inverse @ of_y
    effect = error = None
    if n and xx > 1e-12 * scale:
        effect = float(xy / xx)
        free = round(n - routes - np.linalg.matrix_rank(gram, tol=1e-9, hermitian=True) - 1)
        error = float(np.sqrt(max(yy - effect * xy, 0.0) / free / xx)) if free > 0 else None
    return spark.createDataFrame([(int(n), effect, error)], "observations bigint, effect double, std_error double")


def route_volume_trend(volume: DataFrame) -> DataFrame:
    """Each route-month beside the same route's previous calendar month.

    ``prev_arrivals`` and ``prev_temp_diff`` are NULL when the route had no
    arrivals the month before; ``arrivals_change`` is the difference. The input
    is already one row per route and month, so the window partitions are small.
    """
    idx = F.col("year") * 12 + F.col("month")
    w = Window.partitionBy("origin_country_name", "arrival_country_name").orderBy(idx)
    prev_idx, prev_n, prev_t = F.lag(idx).over(w), F.lag("arrivals").over(w), F.lag("temp_diff").over(w)
    adjacent = prev_idx == idx - 1
    out = volume.select(*ROUTE, "arrivals", "temp_diff",
                        F.when(adjacent, prev_n).alias("prev_arrivals"),
                        F.when(adjacent, prev_t).alias("prev_temp_diff"))
    return out.withColumn("arrivals_change", F.col("arrivals") - F.col("prev_arrivals"))


def temperature_correlation(volume: DataFrame) -> DataFrame:
    """Per origin country: months with a known difference and the Pearson correlation.

    The correlation of monthly route volume with the temperature difference is
    NULL with fewer than two months or when either series is constant.
    """
    known = volume.where(F.col("temp_diff").isNotNull()).withColumn("_n", F.col("arrivals").cast("double"))
    agg = known.groupBy("origin_country_name").agg(
        F.count(F.lit(1)).alias("months"),
        F.covar_samp("_n", "temp_diff").alias("_cov"),
        F.stddev_samp("_n").alias("_sx"), F.stddev_samp("temp_diff").alias("_sy"))
    corr = F.when((F.col("months") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0),
                  F.col("_cov") / (F.col("_sx") * F.col("_sy")))
    return agg.select("origin_country_name", "months", corr.alias("correlation"))


def stay_length_by_origin(gold: DataFrame) -> DataFrame:
    """Travellers, mean and longest stay in days per origin country and month.

    Only arrivals with a known departure on or after the arrival day count.
    """
    stay = F.col("depdate") - F.col("arrdate")
    return (gold.where(F.col("depdate").isNotNull() & (F.col("depdate") >= F.col("arrdate")))
            .groupBy("origin_country_name", "year", "month")
            .agg(F.count(F.lit(1)).alias("travellers"), F.avg(stay).alias("avg_stay_days"),
                 F.max(stay).alias("max_stay_days")))


def arrivals_by_arrival_state(gold: DataFrame, cities: DataFrame) -> DataFrame:
    """Gold arrivals per arrival state and month, beside the state's city population.

    Each city counts once per state however many race rows repeat its figures.
    """
    city_pop = (cities.groupBy("city", "state_code").agg(F.max("total_population").alias("_pop"))
                .groupBy("state_code").agg(F.sum("_pop").alias("city_population")))
    counts = gold.groupBy("arrival_state_code", "year", "month").agg(F.count(F.lit(1)).alias("arrivals"))
    joined = counts.join(city_pop, counts["arrival_state_code"] == city_pop["state_code"], "left")
    return joined.select("arrival_state_code", "year", "month", "arrivals", "city_population")


def arrivals_by_visa_mode(gold: DataFrame) -> DataFrame:
    """Gold arrivals per month, origin, visa category and mode of travel, codes decoded."""
    return (gold.groupBy("year", "month", "origin_country_name",
                         decode("i94visa", VISA_CATEGORIES).alias("visa_category"),
                         decode("i94mode", TRAVEL_MODES).alias("travel_mode"))
            .agg(F.count(F.lit(1)).alias("arrivals")))


def temperature_country_list(temps: DataFrame) -> DataFrame:
    """Distinct canonical countries with readings, sorted by code point."""
    return temps.select("canon_country_name").distinct().orderBy(F.col("canon_country_name").asc_nulls_last())


# DuckDB statements for the analytics over the raw tables.
def _analytics_sql():
    from tripclimate.plans.gold import GOLD_ARRIVALS_SQL, GOLD_TEMPERATURES_SQL

    means = f"""
SELECT canon_country_name, year, month, avg(average_temp) AS avg_temp,
       count(average_temp) AS readings
FROM ({GOLD_TEMPERATURES_SQL}) t
GROUP BY canon_country_name, year, month
"""

    def direction(strict: bool) -> str:
        label = ("CASE WHEN origin_temp > arrival_temp THEN 'to-cooler-temp' "
                 "WHEN origin_temp < arrival_temp THEN 'to-warmer-temp' "
                 "WHEN origin_temp = arrival_temp THEN 'same-temp' END") if strict else (
                 "CASE WHEN origin_temp > arrival_temp THEN 'to-cooler-temp' ELSE 'to-warmer-temp' END")
        return f"""
WITH gold AS ({GOLD_ARRIVALS_SQL}), means AS ({means}),
routes AS (SELECT DISTINCT year, month, origin_country_name, arrival_country_name FROM gold),
joined AS (
  SELECT r.*, o.avg_temp AS origin_temp, a.avg_temp AS arrival_temp
  FROM routes r
  LEFT JOIN means o ON o.canon_country_name = r.origin_country_name AND o.year = r.year AND o.month = r.month
  LEFT JOIN means a ON a.canon_country_name = r.arrival_country_name AND a.year = r.year AND a.month = r.month
)
SELECT year, month, origin_country_name, origin_temp, arrival_country_name, arrival_temp,
       {label} AS direction
FROM joined
"""

    gold_cols = ", ".join(f'g."{c}"' for c in GOLD_ARRIVAL_COLUMNS)
    wide = f"""
WITH gold AS ({GOLD_ARRIVALS_SQL}), means AS ({means})
SELECT {gold_cols}, o.avg_temp AS origin_temp, a.avg_temp AS arrival_temp
FROM gold g
LEFT JOIN means o ON o.canon_country_name = g.origin_country_name AND o.year = g.year AND o.month = g.month
LEFT JOIN means a ON a.canon_country_name = g.arrival_country_name AND a.year = g.year AND a.month = g.month
"""
    volume = f"""
WITH gold AS ({GOLD_ARRIVALS_SQL}), means AS ({means}),
routes AS (SELECT year, month, origin_country_name, arrival_country_name, count(*) AS arrivals
           FROM gold GROUP BY ALL)
SELECT r.year, r.month, r.origin_country_name, r.arrival_country_name, r.arrivals,
       a.avg_temp - o.avg_temp AS temp_diff
FROM routes r
LEFT JOIN means o ON o.canon_country_name = r.origin_country_name AND o.year = r.year AND o.month = r.month
LEFT JOIN means a ON a.canon_country_name = r.arrival_country_name AND a.year = r.year AND a.month = r.month
"""
    anomaly = f"""
WITH volume AS ({volume}), means AS ({means}),
usual AS (SELECT canon_country_name, month, avg(avg_temp) AS temp FROM means GROUP BY ALL),
anomalies AS (SELECT m.canon_country_name, m.year, m.month, m.avg_temp - u.temp AS anomaly
              FROM means m JOIN usual u ON m.canon_country_name = u.canon_country_name AND m.month = u.month)
SELECT v.* EXCLUDE (temp_diff), o.anomaly AS origin_anomaly, a.anomaly AS arrival_anomaly
FROM volume v
LEFT JOIN anomalies o ON o.canon_country_name = v.origin_country_name AND o.year = v.year AND o.month = v.month
LEFT JOIN anomalies a ON a.canon_country_name = v.arrival_country_name AND a.year = v.year AND a.month = v.month
"""
    overstays = f"""
WITH dated AS (
  SELECT *, DATE '1960-01-01' + depdate AS departure,
         CASE WHEN regexp_full_match(dtaddto, '[0-9]{{8}}')
              THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END AS until_day
  FROM ({GOLD_ARRIVALS_SQL}) g
)
SELECT origin_country_name, visatype, count(*) AS arrivals, count(until_day) AS dated_arrivals,
       count(*) FILTER (departure > until_day) AS late_departures,
       count(*) FILTER (until_day IS NOT NULL AND departure IS NULL) AS no_departure,
       max(departure - until_day) FILTER (departure > until_day) AS max_days_over
FROM dated GROUP BY ALL
"""
    correlation = f"""
WITH v AS ({volume})
SELECT origin_country_name, count(*) AS months,
       CASE WHEN count(*) >= 2 AND stddev_samp(arrivals) > 0 AND stddev_samp(temp_diff) > 0
            THEN covar_samp(arrivals, temp_diff) / (stddev_samp(arrivals) * stddev_samp(temp_diff)) END
         AS correlation
FROM v WHERE temp_diff IS NOT NULL
GROUP BY origin_country_name
"""
    trend = f"""
WITH v AS ({volume}),
l AS (
  SELECT *, year * 12 + month AS idx,
         lag(year * 12 + month) OVER w AS prev_idx, lag(arrivals) OVER w AS p_n, lag(temp_diff) OVER w AS p_t
  FROM v WINDOW w AS (PARTITION BY origin_country_name, arrival_country_name ORDER BY year * 12 + month)
)
SELECT year, month, origin_country_name, arrival_country_name, arrivals, temp_diff,
       CASE WHEN prev_idx = idx - 1 THEN p_n END AS prev_arrivals,
       CASE WHEN prev_idx = idx - 1 THEN p_t END AS prev_temp_diff,
       arrivals - CASE WHEN prev_idx = idx - 1 THEN p_n END AS arrivals_change
FROM l
"""
    stay = f"""
SELECT origin_country_name, year, month, count(*) AS travellers,
       avg(depdate - arrdate) AS avg_stay_days, max(depdate - arrdate) AS max_stay_days
FROM ({GOLD_ARRIVALS_SQL}) g
WHERE depdate IS NOT NULL AND depdate >= arrdate
GROUP BY origin_country_name, year, month
"""
    by_state = f"""
WITH gold AS ({GOLD_ARRIVALS_SQL}),
city AS (SELECT city, state_code, max(total_population) AS pop FROM city_demographics GROUP BY ALL),
pop AS (SELECT state_code, sum(pop) AS city_population FROM city GROUP BY state_code),
counts AS (SELECT arrival_state_code, year, month, count(*) AS arrivals FROM gold GROUP BY ALL)
SELECT c.arrival_state_code, c.year, c.month, c.arrivals, CAST(p.city_population AS BIGINT) AS city_population
FROM counts c LEFT JOIN pop p ON p.state_code = c.arrival_state_code
"""
    modes = " ".join(f"WHEN i94mode = {k} THEN '{v}'" for k, v in TRAVEL_MODES.items())
    visas = " ".join(f"WHEN i94visa = {k} THEN '{v}'" for k, v in VISA_CATEGORIES.items())
    visa_mode = f"""
SELECT year, month, origin_country_name,
       CASE WHEN i94visa IS NULL THEN NULL {visas} ELSE 'unknown' END AS visa_category,
       CASE WHEN i94mode IS NULL THEN NULL {modes} ELSE 'unknown' END AS travel_mode,
       count(*) AS arrivals
FROM ({GOLD_ARRIVALS_SQL}) g GROUP BY ALL
"""
    countries = f"""
SELECT DISTINCT canon_country_name FROM ({GOLD_TEMPERATURES_SQL}) t ORDER BY canon_country_name
"""
    return (means, direction(False), direction(True), wide, volume, correlation, stay, by_state, countries,
            visa_mode, trend, anomaly, overstays)


(COUNTRY_MONTH_TEMPERATURE_SQL, TEMPERATURE_DIRECTION_SQL, TEMPERATURE_DIRECTION_STRICT_SQL,
 ARRIVALS_WITH_TEMPERATURES_SQL, ROUTE_MONTHLY_VOLUME_SQL, TEMPERATURE_CORRELATION_SQL,
 STAY_LENGTH_BY_ORIGIN_SQL, ARRIVALS_BY_ARRIVAL_STATE_SQL, TEMPERATURE_COUNTRY_LIST_SQL,
 ARRIVALS_BY_VISA_MODE_SQL, ROUTE_VOLUME_TREND_SQL, TRAVEL_BY_ANOMALY_SQL, OVERSTAYS_BY_ORIGIN_SQL) = _analytics_sql()


def _visitors_sql():
    from tripclimate.plans.gold import GOLD_ARRIVALS_SQL
    return f"""
WITH stays AS (SELECT origin_country_name, arrdate, CASE WHEN depdate >= arrdate THEN depdate END AS gone
               FROM ({GOLD_ARRIVALS_SQL}) g),
days AS (SELECT origin_country_name, unnest(generate_series(min(arrdate), max(greatest(arrdate, coalesce(gone, arrdate))))) AS d
         FROM stays GROUP BY 1)
SELECT d.origin_country_name, CAST(DATE '1960-01-01' + CAST(d.d AS INTEGER) AS DATE) AS day,
       count(*) FILTER (s.gone IS NOT NULL AND s.arrdate = d.d) AS arrived, count(*) FILTER (s.gone = d.d) AS departed,
       count(*) FILTER (s.arrdate <= d.d AND d.d < s.gone) AS present,
       count(*) FILTER (s.gone IS NULL AND s.arrdate = d.d) AS open_stays
FROM days d JOIN stays s USING (origin_country_name) GROUP BY 1, 2
"""


VISITORS_BY_DAY_SQL = _visitors_sql()
