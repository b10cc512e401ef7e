-- Vertices with distinct in- and out-degrees.
WITH fields AS (
  SELECT line_no, list_filter(
           list_transform(
             regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*"|[^,"]|")*)', 1),
             lambda f: regexp_replace(CASE WHEN regexp_full_match(regexp_replace(f, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '"(?:[^"]|"")*"') THEN replace(substr(regexp_replace(f, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g'), 2, length(regexp_replace(f, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g')) - 2), '""', '"') ELSE regexp_replace(f, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g') END, '^[\s\x0b\x1c-\x1f\x85\p{Z}]+|[\s\x0b\x1c-\x1f\x85\p{Z}]+$', '', 'g')),
           lambda f: f <> '') AS fs
  FROM link_lines
),
edges AS (
  SELECT DISTINCT fs[1] AS src, unnest(fs[2:]) AS dst FROM fields WHERE len(fs) >= 2
),
v AS (SELECT fs[1] AS node FROM fields WHERE len(fs) >= 1 UNION SELECT dst FROM edges),
o AS (SELECT src AS node, count(*) AS n FROM edges GROUP BY src),
i AS (SELECT dst AS node, count(*) AS n FROM edges GROUP BY dst)
SELECT v.node, coalesce(o.n, 0) AS out_degree, coalesce(i.n, 0) AS in_degree, coalesce(o.n, 0) = 0 AS dangling
FROM v LEFT JOIN o ON v.node = o.node LEFT JOIN i ON v.node = i.node
