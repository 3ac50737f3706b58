-- Latest valid version per asset, compared numerically.
WITH v AS (
  SELECT *, trim(version) AS tv,
         regexp_matches(trim(version), '^v[0-9]+\.[0-9]+\.[0-9]+$') AS ok
  FROM asset_versions
), p AS (
  SELECT *,
         CASE WHEN ok THEN CAST(regexp_extract(tv, '^v([0-9]+)\.([0-9]+)\.([0-9]+)$', 1) AS DECIMAL(38,0)) END AS a,
         CASE WHEN ok THEN CAST(regexp_extract(tv, '^v([0-9]+)\.([0-9]+)\.([0-9]+)$', 2) AS DECIMAL(38,0)) END AS b,
         CASE WHEN ok THEN CAST(regexp_extract(tv, '^v([0-9]+)\.([0-9]+)\.([0-9]+)$', 3) AS DECIMAL(38,0)) END AS c
  FROM v
), best AS (
  SELECT name, a, b, c, path,
         row_number() OVER (PARTITION BY name ORDER BY a DESC, b DESC, c DESC, path) AS rn
  FROM p WHERE ok
), names AS (
  SELECT name, count(DISTINCT CASE WHEN ok THEN (a, b, c) END) AS n_versions FROM p GROUP BY name
), latest AS (
  SELECT n.name, b.a, b.b, b.c, b.path, n.n_versions
  FROM names n LEFT JOIN best b ON b.name = n.name AND b.rn = 1
)
SELECT name,
       CASE WHEN a IS NOT NULL THEN 'v' || CAST(a AS VARCHAR) || '.' || CAST(b AS VARCHAR) || '.' || CAST(c AS VARCHAR) END AS latest_version,
       path, CAST(n_versions AS BIGINT) AS n_versions
FROM latest
