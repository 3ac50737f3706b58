-- Mean and population deviation of fold scores and fit times per trial.
WITH d AS (
  SELECT DISTINCT * FROM trial_metrics WHERE step BETWEEN 1 AND 5
), fs AS (
  SELECT trial_id, CAST(count(*) AS INTEGER) AS n_folds, avg(metric) AS mean_score, stddev_pop(metric) AS std_score,
         avg(fit_seconds) AS mean_fit_time, stddev_pop(fit_seconds) AS std_fit_time
  FROM d WHERE metric IS NOT NULL AND NOT isnan(metric)
  GROUP BY trial_id
)
SELECT * FROM fs
