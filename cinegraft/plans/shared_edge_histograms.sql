-- Histograms of A and B on edges shared per attribute.
WITH vals AS (SELECT 'release_year' AS attribute, 'A' AS series, (CASE WHEN regexp_full_match(regexp_replace(release_year, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(release_year, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS DOUBLE) END) AS value FROM wiki_films UNION ALL SELECT 'release_year' AS attribute, 'B' AS series, (CASE WHEN regexp_full_match(regexp_replace(release_year, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(release_year, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS DOUBLE) END) AS value FROM list_films UNION ALL SELECT 'runtime_minutes' AS attribute, 'A' AS series, (CASE WHEN regexp_full_match(regexp_replace(runtime_minutes, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(runtime_minutes, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS DOUBLE) END) AS value FROM wiki_films UNION ALL SELECT 'runtime_minutes' AS attribute, 'B' AS series, (CASE WHEN regexp_full_match(regexp_replace(runtime_minutes, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(runtime_minutes, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS DOUBLE) END) AS value FROM list_films),
v AS (SELECT * FROM vals WHERE value IS NOT NULL AND NOT isnan(value) AND NOT isinf(value)),
r0 AS (SELECT attribute, min(value) AS mn, max(value) AS mx FROM v GROUP BY attribute),
r AS (SELECT *, CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo, CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi FROM r0),
rw AS (SELECT *, (hi - lo) / 20 AS w FROM r),
b0 AS (SELECT v.*, rw.lo, rw.hi, rw.w, least(greatest(floor((v.value - rw.lo) / rw.w), 0), 19) AS est FROM v JOIN rw ON v.attribute = rw.attribute),
b AS (SELECT *, CAST(CASE WHEN value < lo + est * w AND est > 0 THEN est - 1
                          WHEN value >= lo + (est + 1) * w AND est < 19 THEN est + 1 ELSE est END AS INTEGER) AS bin FROM b0),
c AS (SELECT attribute, series, bin, count(*) AS n FROM b GROUP BY attribute, series, bin),
p AS (SELECT DISTINCT attribute, s.series FROM v CROSS JOIN (VALUES ('A'), ('B')) s(series)),
g AS (SELECT p.attribute, p.series, rw.lo, rw.hi, rw.w, CAST(bn AS INTEGER) AS bin FROM p JOIN rw ON p.attribute = rw.attribute, range(20) t(bn))
SELECT g.attribute, g.series, g.bin, g.lo + g.bin * g.w AS lo,
       CASE WHEN g.bin = 19 THEN g.hi ELSE g.lo + (g.bin + 1) * g.w END AS hi,
       coalesce(c.n, 0) AS count
FROM g LEFT JOIN c ON c.attribute = g.attribute AND c.series = g.series AND c.bin = g.bin
