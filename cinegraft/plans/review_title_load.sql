-- Reviews and share of all usable reviews per title key and year.
WITH r AS (
  SELECT regexp_replace(lower(trim(regexp_replace(movie, '[\s\x0b\x1c-\x1f\x85\p{Z}]+', ' ', 'g'))), '[^a-z0-9]+', '', 'g') AS title_key,
         trim(regexp_replace(movie, '[\s\x0b\x1c-\x1f\x85\p{Z}]+', ' ', 'g')) AS title,
         TRY_CAST(NULLIF(regexp_extract(trim(regexp_replace(release, '[\s\x0b\x1c-\x1f\x85\p{Z}]+', ' ', 'g')), '((?:19|20)[0-9]{2})', 1), '') AS INTEGER) AS year
  FROM (SELECT DISTINCT * FROM reviews)
),
u AS (SELECT * FROM r WHERE title IS NOT NULL AND title <> '' AND title_key <> '' AND year IS NOT NULL)
SELECT title_key, year, count(*) AS reviews, count(*) / (SELECT count(*) FROM u) AS share
FROM u GROUP BY title_key, year
