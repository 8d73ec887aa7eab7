"""DuckDB SQL equivalents of the dataset build jobs."""

from leafcast.domain import (
    CROP_PESTS,
    PEST_COLUMNS,
    TRITICALE,
    WEATHER_COLUMNS,
    pest_columns,
    normalize_pest_name,
)
from leafcast.plans.common_sql import (
    BLOTCH_GRADINGS_CTE,
    GRADINGS_CTE,
    LIST_ORDER,
    MODELLED_METHOD_FILTER,
    LON_LAT_COLUMNS,
    format_each,
    first_non_null_sql,
    week_start_sql,
    trailing_weather_sql,
)
from leafcast.plans.gradings_sql import pivot_pests_sql
from leafcast.plans.ingest_sql import RESPONSES_CTE, MERGED_READINGS_CTE

_WEATHER_SELECT_LIST = ", ".join(WEATHER_COLUMNS)

TRITICALE_DATASET = f"""
WITH {GRADINGS_CTE},
pivoted AS (
    SELECT series_id, graderingsdatum, sortnamn, northing, easting, lat, lon,
           {pivot_pests_sql(CROP_PESTS[TRITICALE])}
    FROM gradings
    WHERE lower(groda) = 'rågvete' AND located AND {MODELLED_METHOD_FILTER}
        AND graderingsdatum BETWEEN DATE '2016-01-01' AND DATE '2024-01-01'
        AND skadegorare IN {CROP_PESTS[TRITICALE]}
    GROUP BY ALL),
kept AS (
    SELECT * FROM pivoted WHERE stage IS NOT NULL
    QUALIFY week(min(graderingsdatum) OVER (PARTITION BY series_id)) BETWEEN 15 AND 19
        AND week(max(graderingsdatum) OVER (PARTITION BY series_id)) BETWEEN 26 AND 29)
SELECT series_id, graderingsdatum, week(graderingsdatum)::INTEGER AS iso_week, sortnamn, lat, lon,
       stage, {", ".join(pest_columns(TRITICALE))}, {_WEATHER_SELECT_LIST}
FROM kept LEFT JOIN {trailing_weather_sql("kept", "graderingsdatum", WEATHER_COLUMNS, 3, "2016-01-01")}
    USING (northing, easting, graderingsdatum)
"""

WEEKLY_EXPORT = f"""
WITH {BLOTCH_GRADINGS_CTE},
originals AS (
    SELECT * FROM blotch WHERE located AND stage IS NOT NULL
        AND graderingsdatum BETWEEN DATE '2020-01-07' AND DATE '2024-01-01'
    QUALIFY row_number() OVER (
        PARTITION BY groda, sortnamn, latitud, longitud, graderingsdatum, stage, varde
        ORDER BY {LIST_ORDER}) = 1),
weeks AS (
    SELECT northing, easting, {week_start_sql("graderingsdatum")} AS week_start, lat, lon,
           avg(varde) AS varde, avg(stage) AS stage, {first_non_null_sql("sortnamn")} AS sortnamn
    FROM originals GROUP BY ALL)
SELECT northing, easting, week_start, lat, lon, varde, stage, sortnamn,
       svartpricksjuka AS sensitivity, temp_mean, rain_sum
FROM weeks LEFT JOIN variety_ratings ON variety = sortnamn
LEFT JOIN {trailing_weather_sql("weeks", "week_start", ["temp_mean", "rain_sum"], 4, "2020-01-07")}
    USING (northing, easting, week_start)
"""

_SITE_WEEK_WINDOW = "PARTITION BY northing, easting ORDER BY week_start"
_SMOOTHED_COLUMNS = ", ".join(
    f"""CASE WHEN {column} IS NOT NULL THEN avg({column}) OVER ({_SITE_WEEK_WINDOW}
        ROWS greatest(5, n_weeks // 45) - 1 PRECEDING) END AS {column}_smooth"""
    for column in ("varde", "stage", "temp_mean", "rain_sum")
)

SITE_CHART_LINES = f"""
SELECT northing, easting, week_start, varde, stage, temp_mean, rain_sum, {_SMOOTHED_COLUMNS}
FROM (
    SELECT * REPLACE (CASE WHEN pause > 30 THEN NULL ELSE varde END AS varde,
                      CASE WHEN pause > 30 THEN NULL ELSE stage END AS stage)
    FROM (SELECT *, week_start - lag(week_start) OVER ({_SITE_WEEK_WINDOW}) AS pause,
                 count(*) OVER (PARTITION BY northing, easting) AS n_weeks
          FROM ({WEEKLY_EXPORT})))
"""

CLEANING_FUNNEL = f"""
WITH {GRADINGS_CTE}
SELECT groda, skadegorare, count(*) AS n_raw, count(*) FILTER (complete) AS n_complete,
       count(DISTINCT content) FILTER (complete) AS n_distinct,
       count(DISTINCT content) FILTER (complete AND has_site) AS n_numeric,
       count(DISTINCT content) FILTER (complete AND located) AS n_located,
       count(DISTINCT (northing, easting, {week_start_sql("graderingsdatum")}))
           FILTER (complete AND located) AS n_site_weeks
FROM (SELECT *, (sortnamn, latitud, longitud, graderingsdatum, stage, varde) AS content,
             graderingsdatum IS NOT NULL AND stage IS NOT NULL
                 AND latitud IS NOT NULL AND longitud IS NOT NULL AS complete
      FROM gradings)
GROUP BY groda, skadegorare
"""

COMPLETE_PANEL_ROWS = f"""
SELECT series_id, graderingsdatum, groda, sortnamn, jordart, plojt, ekologisk, {LON_LAT_COLUMNS},
       utvecklingsstadium, mjoldagg, {_WEATHER_SELECT_LIST}
FROM crop_panel
WHERE {format_each("{0} IS NOT NULL", ["sortnamn", "jordart", "ekologisk", *WEATHER_COLUMNS], " AND ")}
"""

_FIELD_SEASON_KEY = "crop, northing, easting, skordear, sort"
_CROP_PESTS = [
    (crop, list(pests), pest_columns(crop)) for crop, pests in CROP_PESTS.items()
]
_LATEST_VALUE_TEMPLATE = "first_value({0} IGNORE NULLS) OVER whole_series AS {0}"

# Records are numbered in list order, latest response first. The actual series IDs are omitted.
PANEL_FROM_DOWNLOADS = f"""
WITH {RESPONSES_CTE}, {MERGED_READINGS_CTE},
station_readings AS (SELECT station_id, param_key, observed_at, after AS reading FROM merged),
field_seasons AS (
    SELECT row_number() OVER (ORDER BY fetched_at DESC, response_id DESC, place) AS series_id,
           response_id, record.*
    FROM (SELECT *, unnest(records) AS record, generate_subscripts(records, 1) AS place
          FROM answers)),
{GRADINGS_CTE},
crops(crop, pests, own) AS (VALUES {format_each("{0}", _CROP_PESTS)}),
kept AS (
    SELECT * FROM gradings JOIN crops ON lower(groda) = lower(crop)
    WHERE located AND {MODELLED_METHOD_FILTER} AND graderingsdatum IS NOT NULL
        AND list_contains(pests, skadegorare)
    QUALIFY response_id = first_value(response_id) OVER (
        PARTITION BY {_FIELD_SEASON_KEY}, graderingsdatum, skadegorare ORDER BY series_id)),
described AS (
    SELECT * REPLACE ({format_each(_LATEST_VALUE_TEMPLATE, ["lan", "jordart", "forfrukt"])}) FROM kept
    WINDOW whole_series AS (PARTITION BY {_FIELD_SEASON_KEY} ORDER BY series_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
pivoted AS (
    SELECT {_FIELD_SEASON_KEY}, graderingsdatum, lan, jordart, forfrukt, lat, lon, own,
           {pivot_pests_sql([normalize_pest_name(column) for column in PEST_COLUMNS])}
    FROM described GROUP BY ALL)
SELECT crop AS groda, northing, easting, skordear, sort AS sortnamn, graderingsdatum,
       week(graderingsdatum)::INTEGER AS iso_week,
       week(min(graderingsdatum) OVER series) BETWEEN 15 AND 19
           AND week(max(graderingsdatum) OVER series) BETWEEN 26 AND 29 AS full_season,
       lan, jordart, forfrukt, lat, lon, stage,
       {format_each("CASE WHEN list_contains(own, '{0}') THEN {0} END AS {0}", PEST_COLUMNS)}, {_WEATHER_SELECT_LIST}
FROM pivoted
LEFT JOIN {trailing_weather_sql("pivoted", "graderingsdatum", WEATHER_COLUMNS, 3, "2016-01-01")}
    USING (northing, easting, graderingsdatum)
WHERE stage IS NOT NULL
WINDOW series AS (PARTITION BY {_FIELD_SEASON_KEY})
"""
