-- uses: movie_table
SELECT * EXCLUDE (length_minutes, is_adult)
FROM movie_table
WHERE release_year = '2017' AND average_rating IS NOT NULL
QUALIFY row_number() OVER (ORDER BY average_rating DESC, imdb_id, title NULLS FIRST) <= 100
