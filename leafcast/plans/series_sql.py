"""DuckDB SQL equivalents of the series resampling jobs."""

from leafcast.plans.common_sql import (
    BLOTCH_GRADINGS_CTE,
    GRADINGS_CTE,
    first_non_null_sql,
    week_start_sql,
)

WEEKLY_SERIES = f"""
WITH {GRADINGS_CTE}
SELECT series_id, skadegorare, {week_start_sql("graderingsdatum")} AS week_start, count(*) AS n_gradings,
       avg(varde) AS varde_mean, min(varde) AS varde_min, max(varde) AS varde_max,
       coalesce(sum(varde), 0) AS varde_sum, avg(stage) AS stage_mean,
       {first_non_null_sql("matmetod")} AS matmetod
FROM gradings WHERE graderingsdatum IS NOT NULL AND skadegorare IS NOT NULL GROUP BY ALL
"""


def _linear_interpolation_sql(column: str) -> str:
    observed_date = f"CASE WHEN {column} IS NOT NULL THEN graderingsdatum END"
    prev_value = f"last_value({column} IGNORE NULLS) OVER past"
    next_value = f"first_value({column} IGNORE NULLS) OVER future"
    return f"""coalesce({column}, {prev_value} + ({next_value} - {prev_value})
        * (graderingsdatum - max({observed_date}) OVER past)
        / (min({observed_date}) OVER future - max({observed_date}) OVER past)) AS {column}"""


LINEAR_DAILY_SERIES = f"""
WITH {BLOTCH_GRADINGS_CTE},
known AS (
    SELECT series_id, graderingsdatum, count(*) AS n, {first_non_null_sql("varde")} AS varde,
           {first_non_null_sql("stage")} AS stage, {first_non_null_sql("graderingstyp")} AS kind
    FROM blotch GROUP BY ALL),
calendar AS (
    SELECT series_id,
           unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS graderingsdatum
    FROM (SELECT series_id, min(graderingsdatum) AS first_day, max(graderingsdatum) AS last_day
          FROM known GROUP BY ALL))
SELECT series_id, graderingsdatum, n IS NOT NULL AS measured,
       {_linear_interpolation_sql("varde")}, {_linear_interpolation_sql("stage")},
       CASE WHEN count(kind) OVER future > 0 THEN last_value(kind IGNORE NULLS) OVER past END
           AS graderingstyp
FROM calendar LEFT JOIN known USING (series_id, graderingsdatum)
WINDOW past AS (PARTITION BY series_id ORDER BY graderingsdatum),
       future AS (PARTITION BY series_id ORDER BY graderingsdatum
                  ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
"""
