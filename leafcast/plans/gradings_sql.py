"""DuckDB SQL equivalents of the jobs that read stored field seasons."""

from collections.abc import Iterable

from leafcast.domain import CROP_PESTS, RATED_PESTS, WINTER_WHEAT, plain_name
from leafcast.plans.common_sql import (
    BLOTCH_GRADINGS_CTE,
    GRADINGS_CTE,
    LIST_ORDER,
    MODELLED_METHOD_FILTER,
    format_each,
    first_non_null_sql,
)


def pivot_pests_sql(pests: Iterable[str]) -> str:
    """Build SQL aggregates for a visit's mean stage and each pest's first non-null value, or 0."""
    stage_exprs = format_each("avg(stage) FILTER (skadegorare = '{0}')", pests)
    value_exprs = [
        f"coalesce({first_non_null_sql('varde', f'skadegorare = {pest!r}')}, 0) AS {plain_name(pest)}"
        for pest in pests
    ]
    return f"list_avg([{stage_exprs}]) AS stage, {', '.join(value_exprs)}"


FLAT_GRADINGS = f"""
WITH {GRADINGS_CTE}
SELECT {LIST_ORDER}, groda, sortnamn, skordear, latitud, longitud, lan, delomrade, jordart,
       forfrukt, forforfrukt, ekologisk, plojt, sadatum, broddbehandling, utplaceringsdatumfalla,
       graderingsdatum, graderingstyp, stage AS utvecklingsstadium, skadegorare, matmetod, varde
FROM gradings
"""

EXTRACTED_RECORDS = f"""
WITH {BLOTCH_GRADINGS_CTE}
SELECT series_id, groda, count(DISTINCT visit_pos) AS n_visits, count(*) AS n_gradings,
       min(graderingsdatum) AS first_date, max(graderingsdatum) AS last_date,
       list(varde ORDER BY visit_pos, grading_pos) AS vardes
FROM blotch WHERE graderingsdatum BETWEEN DATE '2020-01-07' AND DATE '2024-01-01'
GROUP BY ALL
"""

CODE_LISTS = f"""
WITH {GRADINGS_CTE}
SELECT kind, code, count(*) AS n_gradings, count(DISTINCT series_id) AS n_series,
       min(graderingsdatum) AS first_date, max(graderingsdatum) AS last_date
FROM (SELECT 'crop' AS kind, groda AS code, series_id, graderingsdatum FROM gradings
      UNION ALL SELECT 'pest', skadegorare, series_id, graderingsdatum FROM gradings)
WHERE code IS NOT NULL GROUP BY ALL
"""

CLEAN_GRADINGS = f"""
WITH {GRADINGS_CTE}
SELECT DISTINCT series_id, graderingsdatum, stage, skadegorare, matmetod, varde, northing, easting
FROM gradings WHERE graderingsdatum IS NOT NULL AND stage IS NOT NULL AND has_site
"""

VISIT_PIVOT = f"""
WITH {GRADINGS_CTE}
SELECT series_id, graderingsdatum, {first_non_null_sql("graderingstyp")} AS graderingstyp,
       {first_non_null_sql("matmetod")} AS matmetod, {pivot_pests_sql(CROP_PESTS[WINTER_WHEAT])}
FROM gradings
WHERE lower(groda) = 'höstvete' AND graderingsdatum IS NOT NULL AND {MODELLED_METHOD_FILTER}
    AND skadegorare IN {CROP_PESTS[WINTER_WHEAT]}
GROUP BY series_id, graderingsdatum
"""

NORMAL_SEASON_VISITS = f"""
WITH {GRADINGS_CTE}
SELECT series_id, visit_pos, graderingsdatum, week(graderingsdatum)::INTEGER AS iso_week,
       week(min(graderingsdatum) OVER (PARTITION BY series_id))::INTEGER AS first_week,
       week(max(graderingsdatum) OVER (PARTITION BY series_id))::INTEGER AS last_week
FROM visits WHERE graderingsdatum IS NOT NULL
QUALIFY first_week BETWEEN 15 AND 19 AND last_week BETWEEN 26 AND 29
"""

_RATINGS = " UNION ALL ".join(
    f"SELECT variety AS sortnamn, '{pest}' AS skadegorare, {plain_name(pest)}::DOUBLE AS rating "
    "FROM variety_ratings"
    for pest in RATED_PESTS
)

FILLED_SENSITIVITY = f"""
WITH {GRADINGS_CTE}, ratings AS ({_RATINGS})
SELECT series_id, skadegorare, sortnamn, n_gradings, coalesce(rating, typical) AS sensitivity,
       rating IS NULL AND typical IS NOT NULL AS was_filled
FROM (SELECT series_id, skadegorare, sortnamn, count(*) AS n_gradings FROM gradings GROUP BY ALL)
LEFT JOIN ratings USING (sortnamn, skadegorare)
LEFT JOIN (SELECT skadegorare, median(rating) AS typical FROM ratings GROUP BY ALL)
    USING (skadegorare)
"""
