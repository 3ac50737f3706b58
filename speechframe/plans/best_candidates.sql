-- Best trial per experiment by mean fold score (ties: smallest id).
WITH d AS (
  SELECT DISTINCT * FROM trial_metrics WHERE step BETWEEN 1 AND 5
), fs AS (
  SELECT trial_id, CAST(count(*) AS INTEGER) AS n_folds, avg(metric) AS mean_score, stddev_pop(metric) AS std_score,
         avg(fit_seconds) AS mean_fit_time, stddev_pop(fit_seconds) AS std_fit_time
  FROM d WHERE metric IS NOT NULL AND NOT isnan(metric)
  GROUP BY trial_id
), j AS (
  SELECT fs.*, p.experiment, p.hidden_layer_sizes, p.activation, p.solver, p.alpha, p.epsilon, p.learning_rate,
         row_number() OVER (PARTITION BY p.experiment ORDER BY fs.mean_score DESC, fs.trial_id) AS rn,
         count(*) OVER (PARTITION BY p.experiment) AS n_candidates
  FROM fs JOIN trial_params p USING (trial_id)
)
SELECT experiment, trial_id AS best_trial_id, mean_score AS best_score, CAST(n_candidates AS BIGINT) AS n_candidates,
       mean_fit_time, hidden_layer_sizes, activation, solver, alpha, epsilon, learning_rate
FROM j WHERE rn = 1
