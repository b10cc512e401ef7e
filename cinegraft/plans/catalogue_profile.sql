-- Profile of the catalogue's nine fields, one row per line_no.
WITH t AS (SELECT * FROM (SELECT DISTINCT ON (line_no) * FROM catalogue)),
kv AS (
  SELECT 0 AS ord, 'tconst' AS attribute, CAST(tconst AS VARCHAR) AS value FROM t
UNION ALL
  SELECT 1 AS ord, 'title_type' AS attribute, CAST(title_type AS VARCHAR) AS value FROM t
UNION ALL
  SELECT 2 AS ord, 'primary_title' AS attribute, CAST(primary_title AS VARCHAR) AS value FROM t
UNION ALL
  SELECT 3 AS ord, 'original_title' AS attribute, CAST(original_title AS VARCHAR) AS value FROM t
UNION ALL
  SELECT 4 AS ord, 'is_adult' AS attribute, CAST(is_adult AS VARCHAR) AS value FROM t
UNION ALL
  SELECT 5 AS ord, 'start_year' AS attribute, CAST(start_year AS VARCHAR) AS value FROM t
UNION ALL
  SELECT 6 AS ord, 'end_year' AS attribute, CAST(end_year AS VARCHAR) AS value FROM t
UNION ALL
  SELECT 7 AS ord, 'runtime_minutes' AS attribute, CAST(runtime_minutes AS VARCHAR) AS value FROM t
UNION ALL
  SELECT 8 AS ord, 'genres' AS attribute, CAST(genres AS VARCHAR) AS value FROM t
),
f AS (
  SELECT ord, attribute, value,
         (value IS NULL OR value = '' OR value IN ('#N/A','#N/A N/A','#NA','-1.#IND','-1.#QNAN','-NaN','-nan','1.#IND','1.#QNAN','<NA>','N/A','NA','NULL','NaN','None','n/a','nan','null') OR regexp_full_match(value, '[\s\x0b\x1c-\x1f\x85\p{Z}]*') OR value = '\N') AS missing
  FROM kv
),
s AS (
  SELECT ord, attribute, count(*) AS n,
         count(*) FILTER (WHERE missing) AS m,
         count(*) FILTER (WHERE NOT missing) AS present,
         count(DISTINCT value) FILTER (WHERE NOT missing) AS dist,
         coalesce(bool_and(lower(value) IN ('true','false','0','1','yes','no')) FILTER (WHERE NOT missing), false) AS all_bool,
         count(*) FILTER (WHERE NOT missing AND regexp_full_match(regexp_replace(value, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?(?i:inf|infinity)')) AS num,
         avg(length(value)) FILTER (WHERE NOT missing) AS avg_len,
         min(length(value)) FILTER (WHERE NOT missing) AS min_len,
         max(length(value)) FILTER (WHERE NOT missing) AS max_len
  FROM f GROUP BY ord, attribute
),
ty AS (
  SELECT *, CASE WHEN present = 0 THEN 'Unknown (all missing)'
                 WHEN all_bool THEN 'boolean'
                 WHEN num / present > 0.90 THEN 'numeric'
                 WHEN dist / present < 0.20 THEN 'categorical'
                 ELSE 'textual' END AS type
  FROM s
)
SELECT attribute, CAST(m AS VARCHAR) || '/' || CAST(n AS VARCHAR) AS missing_fraction,
       CASE WHEN n = 0 THEN 0.0 ELSE round(100.0 * m / n, 2) END AS missing_percent,
       type,
       CASE WHEN type = 'textual' THEN round(avg_len, 2) END AS avg_len,
       CASE WHEN type = 'textual' THEN CAST(min_len AS INTEGER) END AS min_len,
       CASE WHEN type = 'textual' THEN CAST(max_len AS INTEGER) END AS max_len
FROM ty ORDER BY ord
