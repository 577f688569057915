-- uses: movie_table, name_table
-- For the two checked tables: every key with its rows, and one row that counts nothing.
SELECT 'movie' AS table_name, imdb_id AS id, count(*) AS copies FROM movie_table GROUP BY imdb_id
UNION ALL SELECT 'name', name_id, count(*) FROM name_table GROUP BY name_id
UNION ALL VALUES ('movie', NULL, 0), ('name', NULL, 0)
