-- uses: valid_ratings, site_genres
SELECT window_start, genre, count(*) AS ratings, avg(rating) AS mean_rating
FROM (SELECT *, date_trunc('week', day)::DATE - unnest([0, 7, 14, 21]) AS window_start FROM valid_ratings)
JOIN site_genres USING (movieid)
GROUP BY window_start, genre
