-- uses: movie_table, moviegenre_table
-- Counting in tenths keeps the mean exact until it is rounded to hundredths.
SELECT genre, round(sum(round(average_rating * 10)) * 10 / count(average_rating)) / 100 AS avg_rating
FROM movie_table JOIN moviegenre_table USING (imdb_id)
GROUP BY genre
