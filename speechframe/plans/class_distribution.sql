-- Rows per emotion label of the feature table with each label's share.
SELECT emotion, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share,
       CAST(sum(count(*)) OVER () AS BIGINT) AS total
FROM clip_features GROUP BY emotion
