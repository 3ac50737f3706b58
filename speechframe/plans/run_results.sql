-- Parameters and summary metrics of every trial as a long table.
WITH d AS (
  SELECT DISTINCT * FROM trial_metrics WHERE step BETWEEN 1 AND 5
), fs AS (
  SELECT trial_id, CAST(count(*) AS INTEGER) AS n_folds, avg(metric) AS mean_score, stddev_pop(metric) AS std_score,
         avg(fit_seconds) AS mean_fit_time, stddev_pop(fit_seconds) AS std_fit_time
  FROM d WHERE metric IS NOT NULL AND NOT isnan(metric)
  GROUP BY trial_id
), best AS (
  SELECT trial_id, max(metric) AS best_metric FROM trial_metrics WHERE metric IS NOT NULL AND NOT isnan(metric) GROUP BY trial_id
), params AS (
  SELECT experiment, trial_id AS run_id, 'param' AS kind, k AS key, n AS num_value, s AS str_value
  FROM trial_params,
  (VALUES ('hidden_layer_sizes'), ('activation'), ('solver'), ('learning_rate'), ('alpha'), ('epsilon')) kk(k),
  LATERAL (SELECT
     CASE k WHEN 'alpha' THEN alpha WHEN 'epsilon' THEN epsilon END AS n,
     CASE k WHEN 'hidden_layer_sizes' THEN '[' || array_to_string(list_transform(hidden_layer_sizes, lambda x: CAST(x AS VARCHAR)), ', ') || ']'
            WHEN 'activation' THEN activation WHEN 'solver' THEN solver WHEN 'learning_rate' THEN learning_rate END AS s)
), summ AS (
  SELECT coalesce(fs.trial_id, best.trial_id) AS trial_id, mean_score, std_score, mean_fit_time, best_metric
  FROM fs FULL OUTER JOIN best USING (trial_id)
), metrics AS (
  SELECT p.experiment, s.trial_id AS run_id, 'metric' AS kind, k AS key,
         CASE k WHEN 'cv_mean' THEN mean_score WHEN 'cv_std' THEN std_score WHEN 'mean_fit_time' THEN mean_fit_time ELSE best_metric END AS num_value,
         CAST(NULL AS VARCHAR) AS str_value
  FROM summ s JOIN trial_params p USING (trial_id),
  (VALUES ('cv_mean'), ('cv_std'), ('mean_fit_time'), ('best_metric')) kk(k)
)
SELECT * FROM params
UNION ALL
SELECT * FROM metrics WHERE num_value IS NOT NULL
