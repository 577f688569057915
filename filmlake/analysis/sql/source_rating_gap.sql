-- uses: movie_rating_inputs, moviegenre_table
SELECT genre, count(*) AS films, avg(x) AS catalogue_mean, avg(y) AS site_mean, avg(abs(x - y)) AS mean_abs_gap,
       CASE WHEN count(*) >= 3 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM (SELECT imdb_id, imdb_avg_rating AS x, ml_avg_rating * 2 AS y FROM movie_rating_inputs)
JOIN moviegenre_table USING (imdb_id)
WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY genre
