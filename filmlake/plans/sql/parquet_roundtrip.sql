-- uses: movie_table
SELECT * FROM movie_table
