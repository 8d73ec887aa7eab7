"""DuckDB SQL equivalents of the site jobs."""

from leafcast.plans.common_sql import (
    BLOTCH_GRADINGS_CTE,
    GRADINGS_CTE,
    LIST_ORDER,
    LON_LAT_COLUMNS,
    first_non_null_sql,
    projection_sql,
)

_SITE_HISTORY_WINDOW = (
    f"PARTITION BY northing, easting ORDER BY graderingsdatum, {LIST_ORDER}"
)

FIELD_POSITIONS = f"""
WITH {GRADINGS_CTE}
SELECT series_id,
       CASE WHEN latitud IS NULL OR longitud IS NULL THEN 'missing'
            WHEN NOT has_site THEN 'unreadable'
            WHEN located THEN 'ok' ELSE 'outside' END AS verdict,
       CASE WHEN located THEN lat END AS lat, CASE WHEN located THEN lon END AS lon
FROM seasons
"""

UTM_POSITIONS = f"""
WITH zoned AS (
    SELECT *, (floor(((min(lon) OVER crop + max(lon) OVER crop) / 2 + 180) / 6) + 1)::INTEGER
        AS utm_zone
    FROM (SELECT DISTINCT series_id, groda, {LON_LAT_COLUMNS} FROM crop_panel)
    WHERE lon >= -180 AND lon < 180 AND lat BETWEEN 0 AND 84
    WINDOW crop AS (PARTITION BY groda))
SELECT series_id, groda, lon, lat, utm_zone, easting, northing
FROM {projection_sql("zoned", "lon", "lat", "6 * utm_zone - 183")}
"""

SITE_HISTORY = f"""
WITH {GRADINGS_CTE}
SELECT {LIST_ORDER}, groda, graderingsdatum, skadegorare, varde
FROM gradings WHERE northing = 6193400 AND easting = 402900
"""

BUSIEST_SITE_HISTORY = f"""
WITH {BLOTCH_GRADINGS_CTE}
SELECT {LIST_ORDER}, northing, easting, graderingsdatum, stage, varde, n_at_site
FROM blotch JOIN (SELECT northing, easting, count(*) AS n_at_site FROM blotch WHERE has_site
                  GROUP BY ALL ORDER BY n_at_site DESC, northing, easting LIMIT 1)
    USING (northing, easting)
"""

PERIOD_MEANS = f"""
WITH {GRADINGS_CTE}
SELECT grain, northing, easting, date_trunc(grain, graderingsdatum)::DATE AS period_start,
       count(*) AS n_gradings, avg(varde) AS varde, avg(stage) AS stage,
       {first_non_null_sql("groda")} AS groda, {first_non_null_sql("sortnamn")} AS sortnamn
FROM gradings, (VALUES ('week'), ('month'), ('year')) AS grains(grain)
WHERE skadegorare = 'Svartpricksjuka' AND graderingsdatum IS NOT NULL AND has_site
GROUP BY ALL
"""

GAP_BREAKS = f"""
WITH {BLOTCH_GRADINGS_CTE}
SELECT {LIST_ORDER}, northing, easting, graderingsdatum, gap_days,
       CASE WHEN gap_days > 30 THEN NULL ELSE varde END AS varde,
       CASE WHEN gap_days > 30 THEN NULL ELSE stage END AS stage
FROM (SELECT *, (graderingsdatum - lag(graderingsdatum) OVER ({_SITE_HISTORY_WINDOW}))::INTEGER AS gap_days
      FROM blotch WHERE has_site)
"""

_MOVING_AVERAGE_COLUMNS = ", ".join(
    f"""CASE WHEN varde IS NOT NULL THEN avg(varde) OVER ({_SITE_HISTORY_WINDOW}
        ROWS greatest({min_window}, n_at_site // {divisor}) - 1 PRECEDING) END AS smooth_{name}"""
    for name, min_window, divisor in (("low", 3, 50), ("mid", 5, 45), ("high", 7, 40))
)

MOVING_AVERAGES = f"""
WITH {BLOTCH_GRADINGS_CTE}
SELECT {LIST_ORDER}, graderingsdatum, n_at_site, varde, {_MOVING_AVERAGE_COLUMNS}
FROM (SELECT *, count(*) OVER (PARTITION BY northing, easting) AS n_at_site
      FROM blotch WHERE has_site)
"""

NEIGHBOUR_SEVERITY = f"""
WITH {BLOTCH_GRADINGS_CTE},
observations AS (
    SELECT series_id, graderingsdatum, northing, easting, {first_non_null_sql("varde")} AS varde
    FROM blotch WHERE located GROUP BY ALL),
neighbours AS (
    SELECT a.series_id, a.graderingsdatum, b.varde AS nearby,
           sqrt((a.northing - b.northing) ^ 2 + (a.easting - b.easting) ^ 2) AS distance
    FROM observations a JOIN observations b ON a.series_id <> b.series_id
        AND b.graderingsdatum BETWEEN a.graderingsdatum - 7 AND a.graderingsdatum
    QUALIFY row_number() OVER (PARTITION BY a.series_id, a.graderingsdatum
                               ORDER BY distance, b.graderingsdatum, b.series_id) <= 3)
SELECT series_id, graderingsdatum, varde, count(distance)::INTEGER AS n_neighbours,
       avg(nearby) AS nearby_mean, min(nearby) AS nearby_min, max(nearby) AS nearby_max,
       max(distance) AS farthest_m
FROM observations LEFT JOIN neighbours USING (series_id, graderingsdatum) GROUP BY ALL
"""

# The exact distinct counts that the HyperLogLog sketches estimate.
EXACT_DISTINCT_SITES = f"""
WITH {GRADINGS_CTE}
SELECT skadegorare, year(graderingsdatum)::INTEGER AS grading_year, count(*) AS n_gradings,
       count(DISTINCT (northing, easting)) AS sites_graded,
       count(DISTINCT (northing, easting)) FILTER (varde > 0) AS sites_struck
FROM gradings WHERE has_site AND graderingsdatum IS NOT NULL AND skadegorare IS NOT NULL
GROUP BY ALL
"""
