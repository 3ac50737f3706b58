-- Deployment per request: pinned if it exists, else by hash bucket and traffic ranges.
WITH f AS (
  SELECT request_id, deployment FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at, body NULLS LAST) AS rn FROM score_requests
  ) WHERE rn = 1
), d AS (
  SELECT deployment, coalesce(sum(traffic_percent) OVER (ORDER BY deployment ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS lo,
         traffic_percent AS pct
  FROM deployments
)
SELECT f.request_id,
       CASE WHEN f.deployment IN (SELECT deployment FROM deployments) THEN f.deployment
            ELSE (SELECT d.deployment FROM d WHERE d.pct > 0
                  AND CAST('0x' || substr(md5('0:' || CAST(f.request_id AS VARCHAR)), 1, 15) AS BIGINT) % 100 >= d.lo
                  AND CAST('0x' || substr(md5('0:' || CAST(f.request_id AS VARCHAR)), 1, 15) AS BIGINT) % 100 < d.lo + d.pct) END AS deployment
FROM f
