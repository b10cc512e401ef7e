-- Running-time bins of table A, or title-length bins when no running time parses.
WITH rt AS (SELECT 'runtime_minutes' AS series, (CASE WHEN regexp_full_match(regexp_replace(runtime_minutes, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(runtime_minutes, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS DOUBLE) END) AS value FROM wiki_films),
ln AS (SELECT 'title_length' AS series, CAST(length(title) AS DOUBLE) AS value FROM wiki_films
       WHERE NOT (title IS NULL OR title = '' OR title IN ('#N/A','#N/A N/A','#NA','-1.#IND','-1.#QNAN','-NaN','-nan','1.#IND','1.#QNAN','<NA>','N/A','NA','NULL','NaN','None','n/a','nan','null') OR regexp_full_match(title, '[\s\x0b\x1c-\x1f\x85\p{Z}]*'))),
vals AS (SELECT * FROM rt WHERE value IS NOT NULL
         UNION ALL SELECT * FROM ln WHERE NOT EXISTS (SELECT 1 FROM rt WHERE value IS NOT NULL)),
v AS (SELECT * FROM vals WHERE value IS NOT NULL AND NOT isnan(value) AND NOT isinf(value)),
r0 AS (SELECT series, min(value) AS mn, max(value) AS mx FROM v GROUP BY series),
r AS (SELECT *, CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo, CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi FROM r0),
rw AS (SELECT *, (hi - lo) / 20 AS w FROM r),
b0 AS (SELECT v.*, rw.lo, rw.hi, rw.w, least(greatest(floor((v.value - rw.lo) / rw.w), 0), 19) AS est FROM v JOIN rw ON v.series = rw.series),
b AS (SELECT *, CAST(CASE WHEN value < lo + est * w AND est > 0 THEN est - 1
                          WHEN value >= lo + (est + 1) * w AND est < 19 THEN est + 1 ELSE est END AS INTEGER) AS bin FROM b0),
c AS (SELECT series, bin, count(*) AS n FROM b GROUP BY series, bin),
p AS (SELECT DISTINCT series FROM v),
g AS (SELECT p.series, rw.lo, rw.hi, rw.w, CAST(bn AS INTEGER) AS bin FROM p JOIN rw ON p.series = rw.series, range(20) t(bn))
SELECT g.series, g.bin, g.lo + g.bin * g.w AS lo,
       CASE WHEN g.bin = 19 THEN g.hi ELSE g.lo + (g.bin + 1) * g.w END AS hi,
       coalesce(c.n, 0) AS count
FROM g LEFT JOIN c ON c.series = g.series AND c.bin = g.bin
