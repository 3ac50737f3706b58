-- Non-empty files whose bytes equal another file's, with the group's smallest path.
WITH f AS (
  SELECT path, content, CAST(octet_length(content) AS BIGINT) AS length
  FROM audio_files WHERE octet_length(content) > 0
)
SELECT path, min(path) OVER (PARTITION BY content) AS group_path,
       count(*) OVER (PARTITION BY content) AS n_in_group, length
FROM f
QUALIFY count(*) OVER (PARTITION BY content) >= 2
