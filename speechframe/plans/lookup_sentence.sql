-- Sentence texts of every parsed WAV file name.
WITH s AS (
  SELECT path, substr(split_part(regexp_extract(path, '[^/]*$'), '.', 1), 3, 3) AS text_id
  FROM audio_files
  WHERE lower(regexp_extract(path, '[^/]*$')) LIKE '%.wav'
)
SELECT s.path, s.text_id, t.text_id IS NOT NULL AS known, t.text_de, t.text_en
FROM s LEFT JOIN sentences t ON t.text_id = s.text_id
