-- Index of the page archive: one row per valid detail page.
SELECT page_id,
       TRY_CAST(NULLIF(regexp_extract(name, '^[0-9]+_((?:19|20)[0-9]{2})_', 1), '') AS INTEGER) AS year,
       name AS file_name, CAST(octet_length(encode(html)) AS BIGINT) AS html_bytes
FROM detail_pages
WHERE status = 200 AND contains(lower(html), '<html')
