"""DuckDB SQL equivalents of the scoring reports."""

from leafcast.domain import CROP_PESTS, pest_columns
from leafcast.plans.common_sql import REGRESSION_METRICS

_SCORED_FORECASTS = (
    "(SELECT * FROM forecast_log WHERE actual IS NOT NULL AND predicted IS NOT NULL)"
)

_LAGGED = " UNION ALL ".join(
    f"""SELECT groda, '{pest}' AS pest, {pest} AS actual,
               lag({pest}) OVER (PARTITION BY series_id ORDER BY graderingsdatum) AS predicted
        FROM crop_panel WHERE groda = '{crop}'"""
    for crop in CROP_PESTS
    for pest in pest_columns(crop)
)

PERSISTENCE_SCORES = f"""
SELECT groda, pest, count(*) AS n_pairs, {REGRESSION_METRICS}
FROM ({_LAGGED}) WHERE actual IS NOT NULL AND predicted IS NOT NULL GROUP BY groda, pest
"""

FORECAST_SCORES = f"""
SELECT model_name, groda, skadegorare, count(*) AS n_rows, {REGRESSION_METRICS},
       count(*) FILTER (actual > 30) AS n_peaks,
       avg(predicted - actual) FILTER (actual > 30) AS peak_bias
FROM {_SCORED_FORECASTS} GROUP BY model_name, groda, skadegorare
"""

LEADERBOARD = f"""
SELECT model_name, count(*) AS n_combinations, avg(r2) AS mean_r2, avg(mae) AS mean_mae,
       avg(mse) AS mean_mse, row_number() OVER (ORDER BY avg(mse), model_name)::INTEGER AS place
FROM ({FORECAST_SCORES}) GROUP BY model_name
"""

TRAINING_LOSSES = f"""
SELECT model_name, groda, skadegorare, count(*) AS n_rows, sqrt(avg(e * e)) AS rmse,
       avg(abs(e) + ln((1 + exp(-2 * abs(e))) / 2)) AS log_cosh,
       avg(greatest(0.55 * e, -0.45 * e)) AS pinball,
       avg(CASE WHEN abs(e) <= 0.1 THEN e * e / 2 ELSE 0.1 * (abs(e) - 0.05) END) AS huber,
       avg(CASE WHEN abs(e) > 0.1 THEN 5 * abs(e) ELSE abs(e) END) AS spike_weighted
FROM (SELECT *, (actual - predicted) / 100 AS e FROM {_SCORED_FORECASTS}) GROUP BY ALL
"""

FOLD_SCORE_STATS = f"""
SELECT model_name, groda, skadegorare, count(*) AS n_folds, avg(r2) AS r2_mean,
       stddev_pop(r2) AS r2_std, avg(mse) AS mse_mean, stddev_pop(mse) AS mse_std
FROM (SELECT model_name, groda, skadegorare, {REGRESSION_METRICS}
      FROM {_SCORED_FORECASTS} GROUP BY model_name, groda, skadegorare, fold_no)
GROUP BY ALL
"""

BEST_MODEL_RESIDUALS = f"""
SELECT groda, skadegorare, model_name, series_id, graderingsdatum, actual, predicted,
       predicted - actual AS residual, r2 AS model_r2, actual > 30 AS is_peak
FROM {_SCORED_FORECASTS} JOIN (
    SELECT * FROM ({FORECAST_SCORES})
    QUALIFY row_number() OVER (PARTITION BY groda, skadegorare
                               ORDER BY round(r2, 9) DESC NULLS LAST, model_name) = 1)
    USING (model_name, groda, skadegorare)
"""

PEAK_HISTOGRAM = f"""
WITH peaks AS (
    SELECT model_name, predicted - actual AS r FROM {_SCORED_FORECASTS}
    WHERE groda = 'Höstvete' AND skadegorare = 'Svartpricksjuka' AND actual > 30),
ranges AS (
    SELECT model_name, min(r) - 0.5 * (min(r) = max(r))::INTEGER AS lo,
           max(r) + 0.5 * (min(r) = max(r))::INTEGER AS hi
    FROM peaks GROUP BY ALL)
SELECT model_name, bin::INTEGER AS bin_no, lo + (hi - lo) * bin / 30 AS bin_from,
       lo + (hi - lo) * (bin + 1) / 30 AS bin_to,
       count(*) FILTER (least(29, floor(30 * (r - lo) / (hi - lo))) = bin) AS n_rows
FROM peaks JOIN ranges USING (model_name), range(30) AS bins(bin) GROUP BY ALL
"""

ENSEMBLE_MEANS = """
SELECT series_id, graderingsdatum, groda, skadegorare, count(member)::INTEGER AS n_members,
       avg(member) AS raw_mean,
       CASE WHEN count(member) > 0 THEN least(100, greatest(0, avg(member))) END AS predicted,
       max(seen) AS actual
FROM (SELECT series_id, graderingsdatum, groda, skadegorare, model_name,
             avg(predicted) AS member, max(actual) AS seen
      FROM forecast_log GROUP BY ALL)
GROUP BY ALL
"""

_TREND_CTE = """
samples AS (
    SELECT CASE WHEN trend_label = 1 THEN 'rise' ELSE 'no_rise' END AS truth,
           activations[1] AS rise, activations[2] AS no_rise
    FROM trend_scores WHERE trend_label IN (1, 0, -1) AND len(activations) = 2
        AND activations[1] IS NOT NULL AND activations[2] IS NOT NULL),
classes(class_name) AS (VALUES ('rise'), ('no_rise')),
scored AS (
    SELECT class_name, truth = class_name AS belongs,
           CASE WHEN class_name = 'rise' THEN rise ELSE no_rise END AS threshold
    FROM samples, classes),
curve AS (
    SELECT DISTINCT class_name, threshold, count(*) FILTER (belongs) OVER above AS true_pos,
           count(*) FILTER (NOT belongs) OVER above AS false_pos,
           nullif(count(*) FILTER (belongs) OVER (PARTITION BY class_name), 0) AS positives,
           nullif(count(*) FILTER (NOT belongs) OVER (PARTITION BY class_name), 0) AS negatives
    FROM scored WINDOW above AS (PARTITION BY class_name ORDER BY threshold DESC))"""

CONFUSION_MATRIX = f"""
WITH {_TREND_CTE},
judged AS (
    SELECT truth, CASE WHEN rise >= no_rise THEN 'rise' ELSE 'no_rise' END AS guess,
           exp(CASE WHEN truth = 'rise' THEN rise ELSE no_rise END - greatest(rise, no_rise))
               / (1 + exp(-abs(rise - no_rise))) AS p
    FROM samples)
SELECT a.class_name AS true_class, b.class_name AS predicted_class,
       (SELECT count(*) FROM judged WHERE truth = a.class_name AND guess = b.class_name)
           AS n_samples,
       (SELECT avg((truth = guess)::DOUBLE) FROM judged) AS accuracy,
       (SELECT avg(-ln(greatest(p, 1e-42))) FROM judged) AS log_loss
FROM classes a, classes b
"""

ROC_CURVE = f"""
WITH {_TREND_CTE},
rank_sums AS (
    SELECT class_name, sum(place) FILTER (belongs) AS rank_sum
    FROM (SELECT *, rank() OVER (PARTITION BY class_name ORDER BY threshold)
                    + (count(*) OVER (PARTITION BY class_name, threshold) - 1) / 2 AS place
          FROM scored)
    GROUP BY ALL)
SELECT class_name, threshold, true_pos, false_pos, true_pos / positives AS tpr,
       false_pos / negatives AS fpr,
       (rank_sum - positives * (positives + 1) / 2) / positives / negatives AS auc
FROM curve JOIN rank_sums USING (class_name)
"""

PRECISION_RECALL_CURVE = f"""
WITH {_TREND_CTE}
SELECT class_name, threshold, true_pos + false_pos AS n_flagged, true_pos AS n_hits,
       true_pos / (true_pos + false_pos) AS precision_rate, true_pos / positives AS recall_rate
FROM curve
"""

PEAK_QUARTILES = f"""
WITH peaks AS (SELECT *, predicted - actual AS residual FROM {_SCORED_FORECASTS} WHERE actual > 30),
boxes AS (
    SELECT model_name, groda, skadegorare, count(*) AS n_peaks, min(residual) AS lowest,
           quantile_cont(residual, 0.25) AS q1, quantile_cont(residual, 0.5) AS q2,
           quantile_cont(residual, 0.75) AS q3, max(residual) AS highest
    FROM peaks GROUP BY ALL)
SELECT boxes.*, min(residual) AS whisker_low, max(residual) AS whisker_high
FROM boxes JOIN peaks USING (model_name, groda, skadegorare)
WHERE residual BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 GROUP BY ALL
"""

OUTBREAK_WARNINGS = f"""
SELECT model_name, groda, skadegorare, count(*) AS n_series, count(outbreak) AS n_outbreaks,
       count(*) FILTER (warning < outbreak) AS n_early,
       count(*) FILTER (warning = outbreak) AS n_on_time,
       count(*) FILTER (warning > outbreak) AS n_late,
       count(outbreak) FILTER (warning IS NULL) AS n_missed,
       count(warning) FILTER (outbreak IS NULL) AS n_false_alarms,
       avg(outbreak - warning) AS mean_lead_days
FROM (SELECT model_name, groda, skadegorare, series_id,
             min(graderingsdatum) FILTER (actual > 30) AS outbreak,
             min(graderingsdatum) FILTER (predicted > 30) AS warning
      FROM {_SCORED_FORECASTS} GROUP BY ALL)
GROUP BY ALL
"""
