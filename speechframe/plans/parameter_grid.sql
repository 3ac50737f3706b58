-- Cartesian product of each grid sweep's choices, last parameter (by name) fastest.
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
)
SELECT sweep, candidate, parameter, value FROM grid
