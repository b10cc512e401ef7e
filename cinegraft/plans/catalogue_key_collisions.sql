-- Catalogue title keys shared by differently spelled titles.
WITH lines AS (SELECT DISTINCT * FROM catalogue WHERE tconst IS NOT NULL AND title_type IS NOT NULL AND primary_title IS NOT NULL AND original_title IS NOT NULL AND is_adult IS NOT NULL AND start_year IS NOT NULL AND end_year IS NOT NULL AND runtime_minutes IS NOT NULL AND genres IS NOT NULL),
k AS (
  SELECT regexp_replace(lower(trim(regexp_replace(primary_title, '[\s\x0b\x1c-\x1f\x85\p{Z}]+', ' ', 'g'))), '[^a-z0-9]+', '', 'g') AS title_key,
         primary_title, start_year
  FROM lines WHERE primary_title <> '' AND primary_title <> '\N'
)
SELECT title_key, count(DISTINCT primary_title) AS titles, count(DISTINCT start_year) AS years, count(*) AS lines
FROM k WHERE title_key <> ''
GROUP BY title_key
HAVING count(DISTINCT primary_title) > 1
