-- uses: movie_table, usertag_table, name_table
SELECT 'usertag' AS table_name, count(*) AS row_count FROM usertag_table
UNION ALL SELECT 'movie', count(*) FROM movie_table
UNION ALL SELECT 'name', count(*) FROM name_table
