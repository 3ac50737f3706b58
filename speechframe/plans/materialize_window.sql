-- Daily per-speaker aggregates of the feature table.
SELECT CAST(timestamp AS DATE) AS day, substr(filename, 1, 2) AS speaker_id,
       CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT filename) AS BIGINT) AS n_clips,
       CAST(count(emotion) AS BIGINT) AS labelled,
       avg(CASE WHEN isfinite(feature140) THEN CAST(feature140 AS DOUBLE) END) AS mean_mfcc0
FROM clip_features GROUP BY ALL
