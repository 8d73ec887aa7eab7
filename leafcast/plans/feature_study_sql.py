"""DuckDB SQL equivalents of the feature studies that do not fit a model."""

from leafcast.domain import WINTER_WHEAT
from leafcast.operators.features import feature_names
from leafcast.plans.common_sql import SAMPLES_CTE

TARGET_CORRELATIONS = f"""
WITH {SAMPLES_CTE}
SELECT *, row_number() OVER (ORDER BY round(correlation, 9), feature)::INTEGER AS place
FROM (SELECT feature, count(*) AS n_samples, corr(x, target) AS correlation FROM cells
      GROUP BY feature HAVING min(x) < max(x) AND min(target) < max(target))
WHERE abs(correlation) >= 0.1
"""


def _bin_index_sql(column: str) -> str:
    min_expr, max_expr = (
        f"{agg_func}({column}) OVER (PARTITION BY feature)"
        for agg_func in ("min", "max")
    )
    scaled_expr = f"10 * ({column} - {min_expr}) / nullif({max_expr} - {min_expr}, 0)"
    return f"least(9, coalesce(floor({scaled_expr} + 1e-9), 0))"


MUTUAL_INFORMATION = f"""
WITH {SAMPLES_CTE},
binned AS (
    SELECT feature, (dense_rank() OVER (ORDER BY series_id) - 1) % 10 AS fold,
           {_bin_index_sql("x")} AS a, {_bin_index_sql("target")} AS b
    FROM cells),
joint AS (
    SELECT feature, left_out, a, b,
           count(*) / sum(count(*)) OVER (PARTITION BY feature, left_out) AS p
    FROM binned, range(10) AS folds(left_out) WHERE fold <> left_out
    GROUP BY feature, left_out, a, b),
terms AS (
    SELECT feature, p * ln(p / sum(p) OVER (PARTITION BY feature, left_out, a)
                             / sum(p) OVER (PARTITION BY feature, left_out, b)) AS term
    FROM joint)
SELECT feature, coalesce(sum(term), 0) / 10 AS mean_mi,
       CASE WHEN mean_mi > 0.35 THEN 'high' WHEN mean_mi < 0.1 THEN 'low' ELSE 'middle' END AS band
FROM (SELECT unnest({feature_names(WINTER_WHEAT)}) AS feature) LEFT JOIN terms USING (feature)
GROUP BY feature
"""
