-- Mean critic score of every reviewed horror catalogue film, next to its audience rating.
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
latest AS (
  SELECT tconst, line_no, average_rating,
         CASE WHEN regexp_full_match(regexp_replace(average_rating, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(average_rating, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS DOUBLE) END AS rating
  FROM (SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY line_no DESC) AS rn FROM ratings
        WHERE tconst IS NOT NULL AND tconst <> '' AND average_rating IS NOT NULL
          AND average_rating <> '' AND average_rating <> '\N')
  WHERE rn = 1
),
r AS (
  SELECT DISTINCT review_id, regexp_replace(lower(trim(regexp_replace(movie, '[\s\x0b\x1c-\x1f\x85\p{Z}]+', ' ', 'g'))), '[^a-z0-9]+', '', 'g') AS title_key, TRY_CAST(NULLIF(regexp_extract(release, '((?:19|20)[0-9]{2})', 1), '') AS INTEGER) AS year, regexp_replace(tomatometer, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS score
  FROM reviews
),
parts AS (
  SELECT *, TRY_CAST(regexp_extract(score, '^([0-9]+([.][0-9]+)?)%?$', 1) AS DOUBLE) AS plain,
         TRY_CAST(regexp_extract(score, '^([0-9]+([.][0-9]+)?)/([0-9]+([.][0-9]+)?)$', 1) AS DOUBLE) AS part,
         TRY_CAST(regexp_extract(score, '^([0-9]+([.][0-9]+)?)/([0-9]+([.][0-9]+)?)$', 3) AS DOUBLE) AS most
  FROM r
),
scored AS (
  SELECT title_key, year, CASE WHEN plain <= 100 THEN plain WHEN most > 0 AND part <= most THEN 100 * part / most END AS value FROM parts
)
SELECT i.tconst, count(*) AS reviews, count(value) AS scored, avg(value) AS mean_score, max(latest.rating) AS rating
FROM scored s JOIN index i ON s.title_key = i.title_key AND s.year = i.year LEFT JOIN latest ON latest.tconst = i.tconst
WHERE s.title_key <> ''
GROUP BY i.tconst
