-- German label of every parsed WAV file name.
WITH s AS (
  SELECT path, split_part(regexp_extract(path, '[^/]*$'), '.', 1) AS filename
  FROM audio_files
  WHERE lower(regexp_extract(path, '[^/]*$')) LIKE '%.wav'
), p AS (
  SELECT path, filename,
         CASE WHEN length(filename) >= 2 THEN substr(filename, length(filename) - 1, 1) ELSE '' END AS emotion_code
  FROM s
)
SELECT p.path, p.filename, p.emotion_code, e.emotion
FROM p LEFT JOIN emotion_codes e ON e.emotion_code = p.emotion_code
