-- Table B by enrichment: per tconst the first matching review.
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
  SELECT line_no, review_id, title, regexp_replace(lower(title), '[^a-z0-9]+', '', 'g') AS title_key, year, score FROM (
    SELECT line_no, review_id, trim(regexp_replace(coalesce(movie, ''), '[\s\x0b\x1c-\x1f\x85\p{Z}]+', ' ', 'g')) AS title,
           coalesce(TRY_CAST(NULLIF(regexp_extract(trim(regexp_replace(release, '[\s\x0b\x1c-\x1f\x85\p{Z}]+', ' ', 'g')), '((?:19|20)[0-9]{2})', 1), '') AS INTEGER), 0) AS year,
           trim(regexp_replace(tomatometer, '[\s\x0b\x1c-\x1f\x85\p{Z}]+', ' ', 'g')) AS score
    FROM reviews)
  WHERE year BETWEEN 1970 AND 2000
),
m AS (
  SELECT r.*, i.tconst, i.runtime_minutes,
         row_number() OVER (PARTITION BY i.tconst ORDER BY r.line_no, r.review_id) AS rn
  FROM r JOIN index i ON r.title_key = i.title_key AND r.year = i.year
  WHERE r.title_key <> ''
)
SELECT m.tconst AS "ID", m.title, CAST(m.year AS INTEGER) AS release_year, 'Horror' AS genre,
       CAST(NULL AS VARCHAR) AS director, m.runtime_minutes, l.rating AS imdb_rating,
       TRY_CAST(NULLIF(regexp_replace(m.score, '[^0-9]', '', 'g'), '') AS INTEGER) AS rotten_tomatoes_score
FROM m LEFT JOIN latest l ON m.tconst = l.tconst
WHERE m.rn = 1
