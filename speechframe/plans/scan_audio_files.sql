-- WAV files of the listing: base name, length and modification time.
SELECT path,
       regexp_extract(path, '[^/]*$') AS base_name,
       CAST(length AS BIGINT) AS length,
       modification_time
FROM audio_files
WHERE lower(regexp_extract(path, '[^/]*$')) LIKE '%.wav'
