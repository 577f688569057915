-- uses: typed_movie_table, moviegenre_table
WITH years AS (
    SELECT genre, release_year, count(*) AS films,
           round(sum(round(average_rating * 10)) * 10 / count(*)) / 100 AS avg_rating
    FROM typed_movie_table JOIN moviegenre_table USING (imdb_id)
    WHERE release_year IS NOT NULL AND average_rating IS NOT NULL
    GROUP BY genre, release_year
)
SELECT this.*,
       (rank() OVER (PARTITION BY this.release_year ORDER BY this.avg_rating DESC))::INTEGER AS year_rank,
       previous.avg_rating AS previous_avg
FROM years AS this
LEFT JOIN years AS previous ON previous.genre = this.genre AND previous.release_year = this.release_year - 1
