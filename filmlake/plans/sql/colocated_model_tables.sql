-- uses: movie_table, moviegenre_table, castcrew_table
SELECT genre, category, count(*) AS credits, count(DISTINCT imdb_id) AS films
FROM movie_table JOIN moviegenre_table USING (imdb_id) JOIN castcrew_table USING (imdb_id)
GROUP BY genre, category
