-- Manifest entries whose version text is not a version number.
SELECT name, version,
       CASE WHEN length(trim(version)) = 0 THEN 'empty' ELSE 'format' END AS reason,
       CAST(count(*) AS BIGINT) AS rows
FROM asset_versions
WHERE NOT regexp_matches(trim(version), '^v[0-9]+\.[0-9]+\.[0-9]+$')
GROUP BY name, version
