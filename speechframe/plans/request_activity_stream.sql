-- Requests per five-minute window (aligned to midnight) and pinned deployment.
SELECT time_bucket(INTERVAL '5 minutes', received_at) AS window_start,
       time_bucket(INTERVAL '5 minutes', received_at) + INTERVAL '5 minutes' AS window_end,
       deployment,
       CAST(count(*) AS BIGINT) AS requests,
       CAST(count(DISTINCT request_id) AS BIGINT) AS distinct_requests,
       CAST(coalesce(sum(length(body)), 0) AS BIGINT) AS body_chars
FROM score_requests
GROUP BY ALL
