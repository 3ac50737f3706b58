-- Shift of every feature between versions v1.0.9 and v1.0.10 of the published feature table.
WITH long AS (
  FROM (SELECT version, COLUMNS('^feature[0-9]+$') FROM feature_snapshots WHERE name = 'emotion-features')
  UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS('^feature[0-9]+$')))
), sides AS (
  SELECT column_name,
         CASE WHEN version = 'v1.0.9' AND isfinite(x) THEN CAST(x AS DOUBLE) END AS b,
         CASE WHEN version = 'v1.0.10' AND isfinite(x) THEN CAST(x AS DOUBLE) END AS c
  FROM long
)
SELECT column_name, count(b) AS baseline_valid, count(c) AS current_valid,
       avg(b) AS baseline_mean, avg(c) AS current_mean,
       stddev_pop(b) AS baseline_std, stddev_pop(c) AS current_std,
       CASE WHEN min(b) < max(b) THEN (avg(c) - avg(b)) / stddev_pop(b) END AS shift
FROM sides GROUP BY column_name
