"""DuckDB SQL equivalents of the preparation jobs that do not use random sampling."""

from leafcast.domain import PEST_COLUMNS, WEATHER_COLUMNS, WINTER_WHEAT
from leafcast.operators.features import feature_names
from leafcast.plans.common_sql import (
    HISTORY_WINDOWS,
    SAMPLES_CTE,
    SEASON_WEATHER,
    format_each,
)


def _min_max_scale_sql(column: str, fit_condition: str = "true") -> str:
    min_expr, max_expr = (
        f"{agg_func}({column}) FILTER ({fit_condition}) OVER ()"
        for agg_func in ("min", "max")
    )
    return f"({column} - {min_expr}) / coalesce(nullif({max_expr} - {min_expr}, 0), 1)"


# The training set without the randomly assigned ``is_test`` column.
SCALED_SAMPLES = f"""
WITH {SAMPLES_CTE}
SELECT series_id, graderingsdatum,
       {format_each(_min_max_scale_sql("{0}") + " AS {0}", [*feature_names(WINTER_WHEAT), "target"])},
       samples.target AS target_raw
FROM samples
"""

HISTORY_FEATURES = f"""
SELECT series_id, graderingsdatum, lag(graderingsdatum) OVER series AS previous_date,
       {format_each("lag({0}) OVER series AS lag_{0}", PEST_COLUMNS)}, {SEASON_WEATHER}
FROM crop_panel {HISTORY_WINDOWS}
"""

_CATEGORICAL_COLUMNS = ("sortnamn", "jordart", "forfrukt")
_DISTINCT_VALUES_TEMPLATE = (
    "coalesce(list(DISTINCT {0} ORDER BY {0}) FILTER ({0} IS NOT NULL), []) AS all_{0}"
)

ONE_HOT_INDICATORS = f"""
SELECT series_id, graderingsdatum,
       {format_each("[entry IS NOT DISTINCT FROM {0} FOR entry IN all_{0}]", _CATEGORICAL_COLUMNS, " || ")}
           AS indicators,
       [name FOR name IN [{format_each("'{0}_' || {0}", _CATEGORICAL_COLUMNS)}] IF name IS NOT NULL] AS active_names
FROM crop_panel, (SELECT {format_each(_DISTINCT_VALUES_TEMPLATE, _CATEGORICAL_COLUMNS)} FROM crop_panel)
"""

YEAR_HOLDOUT_SCALING = f"""
SELECT * EXCLUDE (raw), CASE WHEN target IS NOT NULL THEN raw END AS target_restored
FROM (SELECT series_id, graderingsdatum, is_test, avg(is_test::DOUBLE) OVER () AS test_share,
             {format_each(_min_max_scale_sql("{0}", "NOT is_test") + " AS {0}", WEATHER_COLUMNS)},
             {_min_max_scale_sql("svartpricksjuka", "NOT is_test")} AS target, svartpricksjuka AS raw
      FROM (SELECT *, year(graderingsdatum) = 2022 AS is_test
            FROM crop_panel WHERE groda = 'Höstvete'))
"""

TAIL_SPLIT = """
SELECT series_id, graderingsdatum, groda, row_no,
       CASE WHEN row_no < kept - kept // 5 THEN 'train'
            WHEN row_no < kept THEN 'validation' ELSE 'dropped' END AS split_name
FROM (SELECT *, count(*) OVER (PARTITION BY groda) // 32 * 32 AS kept,
             row_number() OVER (PARTITION BY groda ORDER BY graderingsdatum, series_id) - 1
                 AS row_no
      FROM crop_panel)
"""
