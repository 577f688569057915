-- uses: valid_ratings, moviegenre_table
WITH days AS (
    SELECT day, genre, count(*) AS ratings, count(DISTINCT userid) AS raters, sum(rating) AS stars
    FROM valid_ratings JOIN site_links USING (movieid) JOIN moviegenre_table ON imdb_id = imdbid
    GROUP BY day, genre
)
SELECT today.day, today.genre, today.ratings, today.raters, today.stars / today.ratings AS mean_rating,
       sum(recent.ratings)::BIGINT AS week_ratings, sum(recent.stars) / sum(recent.ratings) AS week_mean
FROM days AS today
JOIN days AS recent ON recent.genre = today.genre AND recent.day BETWEEN today.day - 6 AND today.day
GROUP BY ALL
