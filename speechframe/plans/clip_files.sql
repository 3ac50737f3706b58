-- Every listed file with its parsed codes, lookups and first reject reason (null for clips).
WITH s AS (
  SELECT path,
         regexp_extract(path, '[^/]*$') AS base_name,
         split_part(regexp_extract(path, '[^/]*$'), '.', 1) AS filename
  FROM audio_files
), p AS (
  SELECT path, filename,
         lower(base_name) LIKE '%.wav' AND length(filename) = 7 AS well_formed,
         substr(filename, 1, 2) AS speaker_id,
         substr(filename, 3, 3) AS text_id,
         CASE WHEN length(filename) >= 2 THEN substr(filename, length(filename) - 1, 1) ELSE '' END AS emotion_code,
         CASE WHEN length(filename) >= 1 THEN substr(filename, length(filename), 1) ELSE '' END AS take
  FROM s
)
SELECT p.*, k.gender, k.age, t.text_de, t.text_en, e.emotion,
       CASE WHEN NOT p.well_formed THEN 'malformed'
            WHEN k.speaker_id IS NULL THEN 'speaker'
            WHEN t.text_id IS NULL THEN 'sentence'
            WHEN e.emotion_code IS NULL THEN 'emotion' END AS reason
FROM p
LEFT JOIN speakers k ON k.speaker_id = p.speaker_id
LEFT JOIN sentences t ON t.text_id = p.text_id
LEFT JOIN emotion_codes e ON e.emotion_code = p.emotion_code
