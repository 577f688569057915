-- uses: valid_ratings
WITH days AS (
    SELECT movieid, day, count(*) AS ratings, avg(rating) AS mean_rating,
           count(*) FILTER (films_rated = 1) AS one_film_ratings
    FROM (SELECT *, count(DISTINCT movieid) OVER (PARTITION BY userid) AS films_rated FROM valid_ratings)
    GROUP BY movieid, day
), compared AS (
    SELECT movieid, day, ratings,
           (SELECT count(*) FROM valid_ratings AS earlier
            WHERE earlier.movieid = days.movieid
              AND earlier.day BETWEEN days.day - 28 AND days.day - 1) AS prior_ratings,
           mean_rating, one_film_ratings
    FROM days
    WHERE ratings >= 20
)
SELECT * FROM compared WHERE 28 * ratings >= 5 * prior_ratings
