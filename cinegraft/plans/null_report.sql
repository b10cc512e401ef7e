-- Percentage of missing values per table and column.
SELECT 'A' AS table_name, 'id' AS column_name, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE (id IS NULL OR id = '' OR id IN ('#N/A','#N/A N/A','#NA','-1.#IND','-1.#QNAN','-NaN','-nan','1.#IND','1.#QNAN','<NA>','N/A','NA','NULL','NaN','None','n/a','nan','null'))) / count(*) END AS null_percent FROM wiki_films
UNION ALL
SELECT 'A' AS table_name, 'title' AS column_name, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE (title IS NULL OR title = '' OR title IN ('#N/A','#N/A N/A','#NA','-1.#IND','-1.#QNAN','-NaN','-nan','1.#IND','1.#QNAN','<NA>','N/A','NA','NULL','NaN','None','n/a','nan','null'))) / count(*) END AS null_percent FROM wiki_films
UNION ALL
SELECT 'A' AS table_name, 'release_year' AS column_name, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE (release_year IS NULL OR release_year = '' OR release_year IN ('#N/A','#N/A N/A','#NA','-1.#IND','-1.#QNAN','-NaN','-nan','1.#IND','1.#QNAN','<NA>','N/A','NA','NULL','NaN','None','n/a','nan','null'))) / count(*) END AS null_percent FROM wiki_films
UNION ALL
SELECT 'A' AS table_name, 'genre' AS column_name, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE (genre IS NULL OR genre = '' OR genre IN ('#N/A','#N/A N/A','#NA','-1.#IND','-1.#QNAN','-NaN','-nan','1.#IND','1.#QNAN','<NA>','N/A','NA','NULL','NaN','None','n/a','nan','null'))) / count(*) END AS null_percent FROM wiki_films
UNION ALL
SELECT 'A' AS table_name, 'director' AS column_name, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE (director IS NULL OR director = '' OR director IN ('#N/A','#N/A N/A','#NA','-1.#IND','-1.#QNAN','-NaN','-nan','1.#IND','1.#QNAN','<NA>','N/A','NA','NULL','NaN','None','n/a','nan','null'))) / count(*) END AS null_percent FROM wiki_films
UNION ALL
SELECT 'A' AS table_name, 'runtime_minutes' AS column_name, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE (runtime_minutes IS NULL OR runtime_minutes = '' OR runtime_minutes IN ('#N/A','#N/A N/A','#NA','-1.#IND','-1.#QNAN','-NaN','-nan','1.#IND','1.#QNAN','<NA>','N/A','NA','NULL','NaN','None','n/a','nan','null'))) / count(*) END AS null_percent FROM wiki_films
UNION ALL
SELECT 'A' AS table_name, 'imdb_rating' AS column_name, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE (imdb_rating IS NULL OR imdb_rating = '' OR imdb_rating IN ('#N/A','#N/A N/A','#NA','-1.#IND','-1.#QNAN','-NaN','-nan','1.#IND','1.#QNAN','<NA>','N/A','NA','NULL','NaN','None','n/a','nan','null'))) / count(*) END AS null_percent FROM wiki_films
UNION ALL
SELECT 'A' AS table_name, 'rotten_tomatoes_score' AS column_name, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE (rotten_tomatoes_score IS NULL OR rotten_tomatoes_score = '' OR rotten_tomatoes_score IN ('#N/A','#N/A N/A','#NA','-1.#IND','-1.#QNAN','-NaN','-nan','1.#IND','1.#QNAN','<NA>','N/A','NA','NULL','NaN','None','n/a','nan','null'))) / count(*) END AS null_percent FROM wiki_films
UNION ALL
SELECT 'B' AS table_name, 'id' AS column_name, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE (id IS NULL OR id = '' OR id IN ('#N/A','#N/A N/A','#NA','-1.#IND','-1.#QNAN','-NaN','-nan','1.#IND','1.#QNAN','<NA>','N/A','NA','NULL','NaN','None','n/a','nan','null'))) / count(*) END AS null_percent FROM list_films
UNION ALL
SELECT 'B' AS table_name, 'title' AS column_name, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE (title IS NULL OR title = '' OR title IN ('#N/A','#N/A N/A','#NA','-1.#IND','-1.#QNAN','-NaN','-nan','1.#IND','1.#QNAN','<NA>','N/A','NA','NULL','NaN','None','n/a','nan','null'))) / count(*) END AS null_percent FROM list_films
UNION ALL
SELECT 'B' AS table_name, 'release_year' AS column_name, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE (release_year IS NULL OR release_year = '' OR release_year IN ('#N/A','#N/A N/A','#NA','-1.#IND','-1.#QNAN','-NaN','-nan','1.#IND','1.#QNAN','<NA>','N/A','NA','NULL','NaN','None','n/a','nan','null'))) / count(*) END AS null_percent FROM list_films
UNION ALL
SELECT 'B' AS table_name, 'genre' AS column_name, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE (genre IS NULL OR genre = '' OR genre IN ('#N/A','#N/A N/A','#NA','-1.#IND','-1.#QNAN','-NaN','-nan','1.#IND','1.#QNAN','<NA>','N/A','NA','NULL','NaN','None','n/a','nan','null'))) / count(*) END AS null_percent FROM list_films
UNION ALL
SELECT 'B' AS table_name, 'director' AS column_name, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE (director IS NULL OR director = '' OR director IN ('#N/A','#N/A N/A','#NA','-1.#IND','-1.#QNAN','-NaN','-nan','1.#IND','1.#QNAN','<NA>','N/A','NA','NULL','NaN','None','n/a','nan','null'))) / count(*) END AS null_percent FROM list_films
UNION ALL
SELECT 'B' AS table_name, 'runtime_minutes' AS column_name, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE (runtime_minutes IS NULL OR runtime_minutes = '' OR runtime_minutes IN ('#N/A','#N/A N/A','#NA','-1.#IND','-1.#QNAN','-NaN','-nan','1.#IND','1.#QNAN','<NA>','N/A','NA','NULL','NaN','None','n/a','nan','null'))) / count(*) END AS null_percent FROM list_films
UNION ALL
SELECT 'B' AS table_name, 'imdb_rating' AS column_name, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE (imdb_rating IS NULL OR imdb_rating = '' OR imdb_rating IN ('#N/A','#N/A N/A','#NA','-1.#IND','-1.#QNAN','-NaN','-nan','1.#IND','1.#QNAN','<NA>','N/A','NA','NULL','NaN','None','n/a','nan','null'))) / count(*) END AS null_percent FROM list_films
UNION ALL
SELECT 'B' AS table_name, 'rotten_tomatoes_score' AS column_name, CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE (rotten_tomatoes_score IS NULL OR rotten_tomatoes_score = '' OR rotten_tomatoes_score IN ('#N/A','#N/A N/A','#NA','-1.#IND','-1.#QNAN','-NaN','-nan','1.#IND','1.#QNAN','<NA>','N/A','NA','NULL','NaN','None','n/a','nan','null'))) / count(*) END AS null_percent FROM list_films
