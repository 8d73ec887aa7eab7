"""DuckDB reference queries for each stream's output table after all input has been processed."""

from leafcast.plans.common_sql import (
    GRADINGS_CTE,
    HISTORY_WINDOWS,
    SEASON_WEATHER,
    format_each,
    week_start_sql,
)
from leafcast.plans.ingest_sql import RESPONSES_CTE

_GRADING_KEY = (
    "groda",
    "northing",
    "easting",
    "graderingsdatum",
    "skadegorare",
    "matmetod",
)

CURRENT_GRADINGS = f"""
WITH {RESPONSES_CTE}
SELECT {", ".join(_GRADING_KEY)}, varde, stage, response_id, fetched_at
FROM answer_gradings WHERE {format_each("{0} IS NOT NULL", _GRADING_KEY, " AND ")}
QUALIFY row_number() OVER (
    PARTITION BY {", ".join(_GRADING_KEY)}
    ORDER BY fetched_at DESC, response_id DESC, record_pos, visit_pos, grading_pos) = 1
"""

CORRECTED_DAILY_WEATHER = """
SELECT station_id, param_key, observed_at::DATE AS obs_date, count(*) AS n_times,
       count(reading) AS n_values, min(reading) AS day_min, max(reading) AS day_max,
       avg(reading) AS day_mean, coalesce(sum(reading), 0) AS day_sum
FROM (SELECT * FROM station_readings
      QUALIFY row_number() OVER (PARTITION BY station_id, param_key, observed_at
                                 ORDER BY loaded_at DESC, reading DESC NULLS LAST) = 1)
GROUP BY ALL
"""

WEEKLY_SEVERITY = f"""
WITH {GRADINGS_CTE}
SELECT lan, groda, skadegorare, {week_start_sql("graderingsdatum")} AS week_start, count(*) AS n_gradings,
       count(DISTINCT series_id) AS n_series, avg(varde) AS varde_mean, max(varde) AS varde_max
FROM gradings
WHERE matmetod = '% ang blad 1–3' AND varde IS NOT NULL AND graderingsdatum IS NOT NULL
GROUP BY ALL
"""

LATEST_SEASON_FEATURES = f"""
SELECT series_id, count(*) OVER (PARTITION BY series_id) AS n_visits, graderingsdatum AS last_date,
       svartpricksjuka AS last_severity, lag(svartpricksjuka) OVER series AS previous_severity,
       {SEASON_WEATHER}
FROM crop_panel WHERE groda = 'Höstvete' {HISTORY_WINDOWS}
QUALIFY row_number() OVER series = n_visits
"""

WEEKLY_ERRORS = f"""
SELECT model_name, {week_start_sql("graderingsdatum")} AS week_start, count(r) AS n_scored,
       count(*) - count(r) AS n_unscored, avg(r) AS bias, avg(abs(r)) AS mae, avg(r * r) AS mse
FROM (SELECT *, predicted - actual AS r FROM forecast_log) GROUP BY ALL
"""
