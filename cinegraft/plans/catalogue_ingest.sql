-- The catalogue dump typed, truncated lines left out, one row per line_no.
WITH lines AS (SELECT DISTINCT * FROM catalogue WHERE tconst IS NOT NULL AND title_type IS NOT NULL AND primary_title IS NOT NULL AND original_title IS NOT NULL AND is_adult IS NOT NULL AND start_year IS NOT NULL AND end_year IS NOT NULL AND runtime_minutes IS NOT NULL AND genres IS NOT NULL)
SELECT line_no, (CASE WHEN tconst <> '\N' THEN tconst END) AS tconst, (CASE WHEN title_type <> '\N' THEN title_type END) AS title_type,
       (CASE WHEN primary_title <> '\N' THEN primary_title END) AS primary_title, (CASE WHEN original_title <> '\N' THEN original_title END) AS original_title,
       CASE (CASE WHEN is_adult <> '\N' THEN is_adult END) WHEN '1' THEN true WHEN '0' THEN false END AS is_adult,
       (CASE WHEN regexp_full_match((CASE WHEN start_year <> '\N' THEN start_year END), '[0-9]+') THEN TRY_CAST((CASE WHEN start_year <> '\N' THEN start_year END) AS INTEGER) END) AS start_year,
       (CASE WHEN regexp_full_match((CASE WHEN end_year <> '\N' THEN end_year END), '[0-9]+') THEN TRY_CAST((CASE WHEN end_year <> '\N' THEN end_year END) AS INTEGER) END) AS end_year,
       (CASE WHEN regexp_full_match((CASE WHEN runtime_minutes <> '\N' THEN runtime_minutes END), '[0-9]+') THEN TRY_CAST((CASE WHEN runtime_minutes <> '\N' THEN runtime_minutes END) AS INTEGER) END) AS runtime_minutes,
       string_split((CASE WHEN genres <> '\N' THEN genres END), ',') AS genres
FROM lines
