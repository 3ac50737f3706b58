-- Speaker gender and age of every parsed WAV file name.
WITH s AS (
  SELECT path, substr(split_part(regexp_extract(path, '[^/]*$'), '.', 1), 1, 2) AS speaker_id
  FROM audio_files
  WHERE lower(regexp_extract(path, '[^/]*$')) LIKE '%.wav'
)
SELECT s.path, s.speaker_id, k.speaker_id IS NOT NULL AS known,
       CAST(k.gender AS INTEGER) AS gender, CAST(k.age AS INTEGER) AS age
FROM s LEFT JOIN speakers k ON k.speaker_id = s.speaker_id
