"""DuckDB SQL equivalents of the weather jobs."""

from leafcast.plans.common_sql import (
    GRADINGS_CTE,
    LON_LAT_COLUMNS,
    nearest_stations_sql,
    projection_sql,
    daily_readings_sql,
)

_RANKED_STATIONS = nearest_stations_sql("(SELECT * FROM seasons WHERE located)")

PARAMETER_CATALOG = """
SELECT p.param_key, p.title, p.unit_name, count(station_id) AS n_stations,
       count(*) FILTER (measuring_stations = 'CORE') AS n_core,
       count(*) FILTER (active) AS n_active,
       epoch_ms(min(from_ms)) AS earliest_from, epoch_ms(max(to_ms)) AS latest_to
FROM weather_parameters p LEFT JOIN stations s ON p.param_key = s.param_key GROUP BY ALL
"""

ELIGIBLE_STATIONS = """
SELECT station_id, param_key, epoch_ms(from_ms) AS covered_from, epoch_ms(to_ms) AS covered_to,
       latitude, longitude
FROM stations WHERE measuring_stations = 'CORE'
    AND covered_from < TIMESTAMP '2016-01-01' AND covered_to > TIMESTAMP '2024-01-01'
"""

NEAREST_STATIONS = f"""
WITH {GRADINGS_CTE}
SELECT * FROM {_RANKED_STATIONS} WHERE place <= 4 AND distance_m < 50000
"""

FETCH_PLAN = f"""
WITH {GRADINGS_CTE}
SELECT param_key, station_id, n_sites, param_key || '-' || station_id || '.csv' AS file_name,
       CASE WHEN fetched_at IS NULL THEN 'missing'
            WHEN contains(csv_text, 'Kvalitet') THEN 'cached' ELSE 'broken' END AS cache_state
FROM (SELECT param_key, station_id, count(*) AS n_sites FROM {_RANKED_STATIONS}
      WHERE place <= 3 AND param_key IN ('2', '5', '10', '39', '6', '24') GROUP BY ALL)
LEFT JOIN station_archives USING (station_id, param_key)
"""

DAILY_WEATHER = f"SELECT * FROM {daily_readings_sql()}"

TRAILING_RAIN = f"""
WITH rain AS (SELECT * FROM {daily_readings_sql()} WHERE param_key = '5')
SELECT station_id, obs_date, day_sum AS rain_day, (count(day_sum) OVER week)::INTEGER AS days_known,
       CASE WHEN count(day_sum) OVER week = 7 THEN sum(day_sum) OVER week END AS rain_week
FROM (SELECT station_id, DATE '2016-01-01' + step::INTEGER AS obs_date
      FROM (SELECT DISTINCT station_id FROM rain), range(2923) AS days(step))
LEFT JOIN rain USING (station_id, obs_date)
WINDOW week AS (PARTITION BY station_id ORDER BY obs_date ROWS 6 PRECEDING)
"""

SEASON_WEATHER = f"""
WITH spans AS (
    SELECT series_id, {LON_LAT_COLUMNS}, min(graderingsdatum) AS first_day, max(graderingsdatum) AS last_day
    FROM crop_panel GROUP BY ALL),
fields AS {projection_sql("spans", "lon", "lat")}
SELECT series_id, obs_date, avg(day_mean) FILTER (param_key = '2') AS temp_mean,
       avg(day_sum) FILTER (param_key = '5') AS rain_sum,
       (count(day_mean) FILTER (param_key = '2'))::INTEGER AS n_temp,
       (count(day_sum) FILTER (param_key = '5'))::INTEGER AS n_rain
FROM (SELECT *, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS obs_date
      FROM fields)
LEFT JOIN (SELECT * FROM {nearest_stations_sql("fields")} WHERE place <= 4 AND param_key IN ('2', '5'))
    USING (northing, easting)
LEFT JOIN {daily_readings_sql()} USING (station_id, param_key, obs_date)
GROUP BY series_id, obs_date
"""

HUMIDITY_RAIN_OVERLAP = f"""
WITH days AS (SELECT * FROM {daily_readings_sql()} WHERE param_key IN ('5', '6')),
shared AS (
    SELECT station_id, count(*) AS n, min(obs_date) AS first_shared, max(obs_date) AS last_shared
    FROM (SELECT station_id, obs_date FROM days WHERE n_values > 0
          GROUP BY station_id, obs_date HAVING count(*) = 2)
    GROUP BY ALL)
SELECT station_id, n_humidity_days, n_rain_days, coalesce(n, 0) AS n_shared_days,
       first_shared, last_shared
FROM (SELECT station_id, count(*) FILTER (param_key = '6' AND n_values > 0) AS n_humidity_days,
             count(*) FILTER (param_key = '5' AND n_values > 0) AS n_rain_days
      FROM days GROUP BY station_id HAVING count(DISTINCT param_key) = 2)
LEFT JOIN shared USING (station_id)
"""

VISIT_DAY_WEATHER = f"""
SELECT series_id, graderingsdatum, lon, lat, request_id, avg_temp, min_temp, max_temp, precipitation
FROM (SELECT series_id, graderingsdatum, {LON_LAT_COLUMNS} FROM crop_panel)
LEFT JOIN point_weather ON longitude = lon AND latitude = lat AND weather_date = graderingsdatum
    AND coalesce(avg_temp, min_temp, max_temp, precipitation) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY series_id, graderingsdatum ORDER BY request_id DESC) = 1
"""
