-- One current rating per title.
WITH latest AS (
  SELECT tconst, line_no, average_rating,
         CASE WHEN regexp_full_match(regexp_replace(average_rating, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(average_rating, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS DOUBLE) END AS rating
  FROM (SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY line_no DESC) AS rn FROM ratings
        WHERE tconst IS NOT NULL AND tconst <> '' AND average_rating IS NOT NULL
          AND average_rating <> '' AND average_rating <> '\N')
  WHERE rn = 1
)
SELECT * FROM latest
