-- The review feed de-duplicated and cleaned, unusable reviews left out.
WITH rev AS (
  SELECT review_id, line_no, title, regexp_replace(lower(title), '[^a-z0-9]+', '', 'g') AS title_key, release_year, score_digits, published_at, ingested_at
  FROM (
    SELECT review_id, line_no, trim(regexp_replace(movie, '[\s\x0b\x1c-\x1f\x85\p{Z}]+', ' ', 'g')) AS title,
           TRY_CAST(NULLIF(regexp_extract(trim(regexp_replace(release, '[\s\x0b\x1c-\x1f\x85\p{Z}]+', ' ', 'g')), '((?:19|20)[0-9]{2})', 1), '') AS INTEGER) AS release_year,
           NULLIF(regexp_replace(trim(regexp_replace(tomatometer, '[\s\x0b\x1c-\x1f\x85\p{Z}]+', ' ', 'g')), '[^0-9]', '', 'g'), '') AS score_digits,
           published_at, ingested_at
    FROM (SELECT DISTINCT * FROM reviews)
  )
)
SELECT * FROM rev
WHERE title IS NOT NULL AND title <> '' AND title_key <> '' AND release_year IS NOT NULL
