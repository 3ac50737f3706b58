-- Smallest candidate with the same effective setting.
WITH s AS (
  SELECT DISTINCT ON (sweep, parameter) * FROM search_space
), g AS (
  SELECT sweep FROM s GROUP BY sweep HAVING bool_and(distribution = 'choice')
), p AS (
  SELECT s.sweep, parameter, choices, CAST(len(choices) AS BIGINT) AS n FROM s JOIN g USING (sweep)
), st AS (
  SELECT *,
         coalesce(CAST(product(n) OVER (PARTITION BY sweep ORDER BY parameter DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS BIGINT), 1) AS stride,
         CAST(product(n) OVER (PARTITION BY sweep) AS BIGINT) AS total
  FROM p
), grid AS (
  SELECT sweep, CAST(cand AS INTEGER) AS candidate, parameter,
         choices[CAST((cand // stride) % n AS INTEGER) + 1] AS value
  FROM st, range(0, total) r(cand)
), sol AS (
  SELECT sweep, candidate, value AS solver FROM grid WHERE parameter = 'solver'
), eff AS (
  SELECT g.sweep, g.candidate,
         list((g.parameter, g.value) ORDER BY g.parameter, g.value) AS setting
  FROM grid g LEFT JOIN sol USING (sweep, candidate)
  WHERE NOT (g.parameter = 'learning_rate' AND coalesce(sol.solver = 'sgd', false) = false)
    AND NOT (g.parameter = 'epsilon' AND coalesce(sol.solver = 'adam', false) = false)
  GROUP BY g.sweep, g.candidate
)
SELECT sweep, candidate, CAST(min(candidate) OVER (PARTITION BY sweep, setting) AS INTEGER) AS equivalent_to FROM eff
