-- Median stopping rule over running averages.
WITH m AS (
  SELECT trial_id, step, metric,
         row_number() OVER (PARTITION BY trial_id, step ORDER BY logged_at DESC, metric DESC) AS rn
  FROM trial_metrics WHERE metric IS NOT NULL AND NOT isnan(metric)
), series AS (
  SELECT m.trial_id, p.experiment, m.step, m.metric FROM m JOIN trial_params p USING (trial_id) WHERE rn = 1
), last AS (
  SELECT trial_id, experiment, CAST(max(step) AS INTEGER) AS last_step FROM series GROUP BY ALL
), ev AS (
  SELECT * FROM series WHERE step > 5 AND step % 1 = 0
), run AS (
  SELECT *, avg(metric) OVER (PARTITION BY trial_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ra,
            max(metric) OVER (PARTITION BY trial_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS bsf
  FROM series
), evr AS (
  SELECT * FROM run WHERE step > 5 AND step % 1 = 0
), med AS (
  SELECT experiment, step, median(ra) AS md FROM evr GROUP BY ALL
), fails AS (
  SELECT evr.* FROM evr JOIN med USING (experiment, step) WHERE bsf < md - 1e-12 * abs(md)
)
SELECT l.trial_id, l.experiment, CAST(f.stop_step AS INTEGER) AS stop_step, l.last_step
FROM last l LEFT JOIN (SELECT trial_id, min(step) AS stop_step FROM fails GROUP BY trial_id) f USING (trial_id)
