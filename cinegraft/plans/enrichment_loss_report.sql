-- Why reviews find no film of the horror catalogue.
WITH index AS (
  SELECT title_key, year, tconst, runtime_minutes, genres FROM (
    SELECT *, row_number() OVER (PARTITION BY title_key, year ORDER BY line_no) AS rn FROM (
      SELECT line_no, tconst, genres,
             regexp_replace(lower(trim(regexp_replace(primary_title, '[\s\x0b\x1c-\x1f\x85\p{Z}]+', ' ', 'g'))), '[^a-z0-9]+', '', 'g') AS title_key,
             coalesce((CASE WHEN regexp_full_match(start_year, '[0-9]+') THEN TRY_CAST(start_year AS INTEGER) END), 0) AS year,
             (CASE WHEN regexp_full_match(runtime_minutes, '[0-9]+') THEN TRY_CAST(runtime_minutes AS INTEGER) END) AS runtime_minutes
      FROM catalogue
      WHERE tconst IS NOT NULL AND title_type IS NOT NULL AND primary_title IS NOT NULL AND original_title IS NOT NULL AND is_adult IS NOT NULL AND start_year IS NOT NULL AND end_year IS NOT NULL AND runtime_minutes IS NOT NULL AND genres IS NOT NULL
        AND title_type = 'movie' AND genres <> '' AND genres <> '\N'
        AND list_contains(string_split(genres, ','), 'Horror')
        AND primary_title <> '' AND primary_title <> '\N'
    ) WHERE year BETWEEN 1970 AND 2000 AND title_key <> ''
  ) WHERE rn = 1
),
r AS (SELECT DISTINCT review_id, regexp_replace(lower(trim(regexp_replace(movie, '[\s\x0b\x1c-\x1f\x85\p{Z}]+', ' ', 'g'))), '[^a-z0-9]+', '', 'g') AS title_key, TRY_CAST(NULLIF(regexp_extract(release, '((?:19|20)[0-9]{2})', 1), '') AS INTEGER) AS year FROM reviews),
judged AS (
  SELECT r.title_key, CASE
    WHEN r.year IS NULL THEN 'no_year' WHEN r.year NOT BETWEEN 1970 AND 2000 THEN 'year_out_of_range' WHEN coalesce(r.title_key, '') = '' THEN 'no_title'
    WHEN EXISTS (SELECT 1 FROM index i WHERE i.title_key = r.title_key AND i.year = r.year) THEN 'matched'
    WHEN EXISTS (SELECT 1 FROM index i WHERE i.title_key = r.title_key) THEN 'other_year' ELSE 'unknown_title' END AS reason
  FROM r
)
SELECT reason, count(judged.reason) AS reviews, count(DISTINCT nullif(title_key, '')) AS titles
FROM (VALUES ('no_year'), ('year_out_of_range'), ('no_title'), ('matched'), ('other_year'), ('unknown_title')) AS reasons(reason) LEFT JOIN judged USING (reason)
GROUP BY reason
