"""Shared SQL fragments for the DuckDB reference implementations of the jobs.

The queries favour obvious correctness over scalability: they use cross joins and sort entire
groups, which makes them an independent check on the distributed plans.
"""

from __future__ import annotations

from collections.abc import Iterable

from leafcast.domain import WINTER_WHEAT, Measure, pest_columns

MODELLED_METHOD_FILTER = "matmetod IN ('% ang blad 1–3', 'mm', 'antal/strå')"
LIST_ORDER = "series_id, visit_pos, grading_pos"
NUMBER_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"


def format_each(template: str, items: Iterable, separator: str = ", ") -> str:
    """Format ``template`` with each item as ``{0}`` and join the results."""
    return separator.join(template.format(item) for item in items)


def parse_number_sql(expr: str) -> str:
    """Return SQL that parses a string as a plain decimal number, or null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '{NUMBER_PATTERN}') THEN TRY_CAST({expr} AS DOUBLE) END"


def day(expr: str) -> str:
    """Return SQL that parses a string as an ISO date, or null if it does not round-trip."""
    parsed = f"TRY_CAST({expr} AS DATE)"
    return f"CASE WHEN length({expr}) = 10 AND {parsed}::VARCHAR = {expr} THEN {parsed} END"


def week_start_sql(date: str) -> str:
    """Return SQL for the Monday on or before ``date``."""
    return f"({date} - (isodow({date}) - 1)::INTEGER)"


def first_non_null_sql(column: str, condition: str = "true") -> str:
    """Return a SQL aggregate for the first non-null value, ordered by ``LIST_ORDER``."""
    return f"first({column} ORDER BY {LIST_ORDER}) FILTER ({column} IS NOT NULL AND {condition})"


def projection_sql(source: str, lon: str, lat: str, meridian: str = "15") -> str:
    """Return a subquery that adds transverse Mercator ``northing`` and ``easting`` to ``source``."""
    terms = (
        (2, 8.377318247344e-4),
        (4, 7.608527788826e-7),
        (6, 1.197638019e-9),
        (8, 2.4434e-12),
    )
    north = " + ".join(f"{c} * sin({k} * xi) * cosh({k} * eta)" for k, c in terms)
    east = " + ".join(f"{c} * cos({k} * xi) * sinh({k} * eta)" for k, c in terms)
    return f"""(
    SELECT * EXCLUDE (s, chi, turn, xi, eta),
           0.9996e0 * 6367449.145771e0 * (xi + {north}) AS northing,
           500000 + 0.9996e0 * 6367449.145771e0 * (eta + {east}) AS easting
    FROM (SELECT *, atan2(tan(chi), cos(turn)) AS xi, atanh(cos(chi) * sin(turn)) AS eta
          FROM (SELECT *, asin(tanh(atanh(s) - 0.0818191910428158e0
                                    * atanh(0.0818191910428158e0 * s))) AS chi
                FROM (SELECT *, sin(radians({lat})) AS s, radians({lon} - ({meridian})) AS turn
                      FROM {source}))))"""


LON_LAT_COLUMNS = f"""
TRY_CAST(regexp_extract(geometry_wkt, '^POINT \\(({NUMBER_PATTERN}) ({NUMBER_PATTERN})\\)$', 1) AS DOUBLE) AS lon,
TRY_CAST(regexp_extract(geometry_wkt, '^POINT \\(({NUMBER_PATTERN}) ({NUMBER_PATTERN})\\)$', 2) AS DOUBLE) AS lat"""

_INVERSE_TERMS = (
    (2, 8.377321681641e-4),
    (4, 5.905869626083e-8),
    (6, 1.673488904988e-10),
)
_INVERSE_NORTH = " - ".join(
    f"{c} * sin({k} * x) * cosh({k} * y)" for k, c in _INVERSE_TERMS
)
_INVERSE_EAST = " - ".join(
    f"{c} * cos({k} * x) * sinh({k} * y)" for k, c in _INVERSE_TERMS
)

# Defines ``seasons`` (with grid coordinates and lat/lon), ``visits`` and ``gradings``.
GRADINGS_CTE = f"""
sited AS (
    SELECT *, {parse_number_sql("latitud")} AS northing, {parse_number_sql("longitud")} AS easting FROM field_seasons),
on_sphere AS (
    SELECT series_id, x - {_INVERSE_NORTH} AS xi, y - {_INVERSE_EAST} AS eta
    FROM (SELECT series_id, northing / 0.9996 / 6367449.145771 AS x,
                 (easting - 500000) / 0.9996 / 6367449.145771 AS y
          FROM sited WHERE northing BETWEEN 0 AND 1e7 AND easting BETWEEN 0 AND 1.5e6)),
positions AS (
    SELECT series_id, 15 + degrees(atan2(sinh(eta), cos(xi))) AS lon,
           degrees(chi + sin(chi) * cos(chi) * (6.739496761943e-3 - 5.314390556e-5 * sin(chi) ^ 2
                   + 5.74891275e-7 * sin(chi) ^ 4 - 6.820452e-9 * sin(chi) ^ 6)) AS lat
    FROM (SELECT *, asin(sin(xi) / cosh(eta)) AS chi FROM on_sphere)),
seasons AS (
    SELECT *, northing IS NOT NULL AND easting IS NOT NULL AS has_site,
           coalesce(lat BETWEEN 55 AND 70 AND lon BETWEEN 10 AND 25, false) AS located
    FROM sited LEFT JOIN positions USING (series_id)),
visits AS (
    SELECT * EXCLUDE (visit), {day("visit.graderingsdatum")} AS graderingsdatum,
           visit.graderingstyp, visit.utvecklingsstadium AS stage, visit.graderinglist
    FROM (SELECT * EXCLUDE (graderingstillfallelist), unnest(graderingstillfallelist) AS visit,
                 (generate_subscripts(graderingstillfallelist, 1) - 1)::INTEGER AS visit_pos
          FROM seasons)),
gradings AS (
    SELECT * EXCLUDE (grading), grading.skadegorare, grading.matmetod, grading.varde
    FROM (SELECT * EXCLUDE (graderinglist), unnest(graderinglist) AS grading,
                 (generate_subscripts(graderinglist, 1) - 1)::INTEGER AS grading_pos
          FROM visits))"""

# Also defines ``blotch``: winter wheat blotch gradings with a valid date.
BLOTCH_GRADINGS_CTE = f"""{GRADINGS_CTE},
blotch AS (
    SELECT * FROM gradings WHERE lower(groda) = 'höstvete' AND skadegorare = 'Svartpricksjuka'
        AND graderingsdatum IS NOT NULL)"""


def nearest_stations_sql(sites: str, start: str = "2016-01-01") -> str:
    """Return a subquery that ranks all eligible stations by distance, per site and parameter."""
    eligible = f"""(
        SELECT * FROM stations WHERE measuring_stations = 'CORE'
            AND from_ms < epoch_ms(TIMESTAMP '{start}') AND to_ms > epoch_ms(TIMESTAMP '2024-01-01')
            AND latitude IS NOT NULL AND longitude IS NOT NULL)"""
    return f"""(
    SELECT northing, easting, param_key,
           row_number() OVER (PARTITION BY northing, easting, param_key
                              ORDER BY distance_m, station_id)::INTEGER AS place,
           station_id, distance_m
    FROM (SELECT a.northing, a.easting, param_key, station_id,
                 sqrt((a.northing - b.northing) ^ 2 + (a.easting - b.easting) ^ 2) AS distance_m
          FROM (SELECT DISTINCT northing, easting FROM {sites} WHERE northing IS NOT NULL) a,
               {projection_sql(eligible, "longitude", "latitude")} b))"""


def daily_readings_sql(start: str = "2016-01-01") -> str:
    """Return a subquery of daily aggregates per station and parameter, strictly inside the period."""
    return f"""(
    SELECT station_id, param_key, observed_at::DATE AS obs_date, count(*) AS n_rows,
           count(reading) AS n_values, min(reading) AS day_min, max(reading) AS day_max,
           avg(reading) AS day_mean, coalesce(sum(reading), 0) AS day_sum
    FROM station_readings
    WHERE observed_at > TIMESTAMP '{start}' AND observed_at < TIMESTAMP '2024-01-01'
    GROUP BY ALL)"""


def trailing_weather_sql(
    source: str, date_col: str, measure_names: Iterable[str], k: int, start: str
) -> str:
    """Return a subquery of trailing 7-day weather for each site and date in ``source``."""
    measures = [Measure.named(name) for name in measure_names]
    daily_template = (
        "avg(day_{0.aggregate}) FILTER (param_key = '{0.param_key}') AS {0.name}"
    )
    weekly_template = (
        "CASE WHEN count({0.name}) = 7 THEN {0.aggregate}({0.name}) END AS {0.name}"
    )
    return f"""(
    SELECT northing, easting, {date_col}, {format_each(weekly_template, measures)}
    FROM (SELECT northing, easting, {date_col}, obs_date, {format_each(daily_template, measures)}
          FROM (SELECT DISTINCT northing, easting, {date_col}, {date_col} - back::INTEGER AS obs_date
                FROM {source}, range(7) AS days(back))
          JOIN {nearest_stations_sql(source, start)} USING (northing, easting)
          JOIN {daily_readings_sql(start)} USING (station_id, param_key, obs_date)
          WHERE place <= {k} GROUP BY ALL)
    GROUP BY ALL)"""


FINITE_R2 = """
CASE WHEN count(*) < 2 THEN NULL
     WHEN min(actual) = max(actual) THEN bool_and(actual = predicted)::DOUBLE
     ELSE 1 - avg((actual - predicted) ^ 2) / var_pop(actual) END AS r2"""
REGRESSION_METRICS = f"{FINITE_R2}, avg(abs(actual - predicted)) AS mae, avg((actual - predicted) ^ 2) AS mse"

SEASON_WEATHER = """
sum(rain_sum) OVER season AS cum_rain_sum, sum(sun_sum) OVER season AS cum_sun_sum,
avg(dew_mean) OVER season AS cum_dew_mean, avg(humidity_mean) OVER season AS cum_humidity_mean,
avg(temp_max) OVER season AS cum_temp_max"""
HISTORY_WINDOWS = """
WINDOW series AS (PARTITION BY series_id ORDER BY graderingsdatum),
       season AS (PARTITION BY series_id, year(graderingsdatum) ORDER BY graderingsdatum
                  ROWS 51 PRECEDING)"""

# Defines ``samples`` (wheat blotch samples without nulls) and ``cells`` (one row per sample and feature).
SAMPLES_CTE = f"""
samples AS (
    SELECT * FROM (
        SELECT series_id, graderingsdatum, iso_week::DOUBLE AS iso_week, {SEASON_WEATHER},
               {format_each("lag({0}) OVER series AS lag_{0}", pest_columns(WINTER_WHEAT))},
               svartpricksjuka AS target
        FROM crop_panel WHERE groda = 'Höstvete' {HISTORY_WINDOWS})
    WHERE COLUMNS(*) IS NOT NULL),
cells AS (
    UNPIVOT samples ON COLUMNS(* EXCLUDE (series_id, graderingsdatum, target))
    INTO NAME feature VALUE x)"""
