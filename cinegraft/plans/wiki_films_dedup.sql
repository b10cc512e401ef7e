-- One row per id: the earliest line.
SELECT id, line_no, title, release_year, genre, director, runtime_minutes, imdb_rating, rotten_tomatoes_score
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY line_no) AS rn FROM wiki_films WHERE id IS NOT NULL)
WHERE rn = 1
