"""DuckDB SQL equivalents of the exploratory summaries."""

from leafcast.domain import CROP_PESTS, WEATHER_COLUMNS, pest_columns
from leafcast.operators.weather import POINT_WEATHER_COLUMNS
from leafcast.plans.common_sql import format_each
from leafcast.plans.weather_sql import VISIT_DAY_WEATHER

_SEVERITIES = """(
    SELECT series_id, svartpricksjuka AS v FROM crop_panel
    WHERE groda = 'Höstvete' AND svartpricksjuka IS NOT NULL)"""


def histograms_sql(bins: int) -> str:
    """Build the query for each wheat series' smoothed histogram, with one row per bin."""
    return f"""
    SELECT series_id, bin::INTEGER AS bin_no, lo + (hi - lo) * bin / {bins} AS bin_from,
           lo + (hi - lo) * (bin + 1) / {bins} AS bin_to, n_values,
           weight / sum(weight) OVER (PARTITION BY series_id) AS probability
    FROM (SELECT series_id, lo, hi, bin,
                 count(*) FILTER (least({bins - 1}, floor({bins} * (v - lo) / (hi - lo))) = bin)
                     AS n_values,
                 n_values / (count(*) * (hi - lo) / {bins}) + 1e-10 AS weight
          FROM {_SEVERITIES} JOIN (
              SELECT series_id, min(v) - 0.5 * (min(v) = max(v))::INTEGER AS lo,
                     max(v) + 0.5 * (min(v) = max(v))::INTEGER AS hi
              FROM {_SEVERITIES} GROUP BY ALL) USING (series_id), range({bins}) AS bins(bin)
          GROUP BY series_id, lo, hi, bin)"""


_KL_PAIRS_CTE = """
pairs AS (
    SELECT a.series_id AS series_a, b.series_id AS series_b,
           sum(a.probability * ln(a.probability / b.probability)) AS kl
    FROM weights a JOIN weights b ON a.bin_no = b.bin_no AND a.series_id < b.series_id
    GROUP BY ALL),
matrix AS (
    SELECT * FROM pairs UNION ALL SELECT series_b, series_a, kl FROM pairs
    UNION ALL SELECT DISTINCT series_id, series_id, 0 FROM weights)"""

_YEAR_MEAN = "avg(svartpricksjuka) FILTER (year(graderingsdatum) = {0}) AS y{0}"

WEEK_BY_YEAR = f"""
SELECT iso_week,
       {format_each(_YEAR_MEAN, range(2016, 2024))}
FROM crop_panel WHERE groda = 'Höstvete' GROUP BY ALL
"""

_BOX_PLOT_COLUMNS = ["utvecklingsstadium", "svartpricksjuka", *POINT_WEATHER_COLUMNS]

BOX_SUMMARY = f"""
WITH cells AS (
    UNPIVOT (SELECT {", ".join(_BOX_PLOT_COLUMNS)}
             FROM crop_panel JOIN ({VISIT_DAY_WEATHER}) USING (series_id, graderingsdatum)
             WHERE groda = 'Höstvete')
    ON COLUMNS(*) INTO NAME feature VALUE v),
judged AS (
    SELECT *, greatest(q1 - v, v - q3) > 1.5 * (q3 - q1) + 1e-9 AS is_outlier
    FROM cells JOIN (SELECT feature, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS q2,
                            quantile_cont(v, 0.75) AS q3 FROM cells GROUP BY ALL) USING (feature))
SELECT feature, count(v) AS n_values, min(v) AS lowest, q1, q2, q3, max(v) AS highest,
       min(v) FILTER (NOT is_outlier) AS whisker_low,
       max(v) FILTER (NOT is_outlier) AS whisker_high,
       count(*) FILTER (is_outlier) AS n_outliers
FROM (SELECT unnest({_BOX_PLOT_COLUMNS}) AS feature) LEFT JOIN judged USING (feature) GROUP BY ALL
"""


def _correlations_sql(crop: str) -> str:
    variables = [
        "iso_week",
        "utvecklingsstadium",
        *pest_columns(crop),
        *WEATHER_COLUMNS,
    ]
    unpivoted_sql = f"""(
        SELECT series_id, graderingsdatum, groda, unnest({variables}) AS name,
               unnest([{", ".join(variables)}]) AS v
        FROM crop_panel WHERE groda = '{crop}')"""
    return f"""
    SELECT groda, variable_a, variable_b, count(x) AS n_rows,
           CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
    FROM (SELECT groda, a.name AS variable_a, b.name AS variable_b,
                 CASE WHEN b.v IS NOT NULL THEN a.v END AS x,
                 CASE WHEN a.v IS NOT NULL THEN b.v END AS y
          FROM {unpivoted_sql} a JOIN {unpivoted_sql} b USING (series_id, graderingsdatum, groda))
    GROUP BY ALL"""


CORRELATION_MATRIX = " UNION ALL ".join(map(_correlations_sql, CROP_PESTS))

SERIES_MOMENTS = f"""
SELECT series_id, count(*) AS n_values, avg(v) AS sev_mean,
       CASE WHEN min(v) < max(v) THEN stddev_samp(v) ELSE 0 END AS sev_std,
       CASE WHEN min(v) < max(v) THEN avg(d ^ 3) / avg(d ^ 2) ^ 1.5 ELSE 0 END AS sev_skew,
       CASE WHEN min(v) < max(v) THEN avg(d ^ 4) / avg(d ^ 2) ^ 2 - 3 ELSE 0 END AS sev_kurtosis
FROM (SELECT *, v - avg(v) OVER (PARTITION BY series_id) AS d FROM {_SEVERITIES}) GROUP BY ALL
"""

SERIES_HISTOGRAMS = histograms_sql(20)

SAMPLED_DIVERGENCES = f"""
WITH weights AS (
    SELECT * FROM ({histograms_sql(10)})
    QUALIFY dense_rank() OVER (ORDER BY md5('42:' || series_id)) <= 278), {_KL_PAIRS_CTE}
SELECT *, coalesce(kl / nullif(max(kl) OVER (PARTITION BY series_b), 0), 0) AS kl_scaled FROM matrix
"""

MOST_DIVERGENT_PAIRS = f"""
WITH weights AS ({histograms_sql(20)}), {_KL_PAIRS_CTE}
SELECT row_number() OVER (ORDER BY round(kl, 6) DESC, series_a, series_b)::INTEGER AS place, *
FROM pairs QUALIFY place <= 10
"""

DIVERGENCE_BANDS = f"""
WITH weights AS ({histograms_sql(50)}), {_KL_PAIRS_CTE}
SELECT *, CASE WHEN max_kl > 0 THEN least(3, floor(4 * mean_kl / max_kl)) ELSE 0 END::INTEGER
    AS kl_group
FROM (SELECT series_a AS series_id, avg(kl) AS mean_kl, max(max(kl)) OVER () AS max_kl
      FROM matrix GROUP BY series_a)
"""
