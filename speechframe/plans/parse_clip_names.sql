-- Positional parts of every WAV file name.
WITH f AS (
  SELECT path, regexp_extract(path, '[^/]*$') AS base_name
  FROM audio_files
  WHERE lower(regexp_extract(path, '[^/]*$')) LIKE '%.wav'
), s AS (
  SELECT path, base_name, split_part(base_name, '.', 1) AS filename FROM f
)
SELECT path, base_name, filename,
       substr(filename, 1, 2) AS speaker_id,
       substr(filename, 3, 3) AS text_id,
       CASE WHEN length(filename) >= 2 THEN substr(filename, length(filename) - 1, 1) ELSE '' END AS emotion_code,
       CASE WHEN length(filename) >= 1 THEN substr(filename, length(filename), 1) ELSE '' END AS take
FROM s
