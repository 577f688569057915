-- uses: current_ratings
WITH RECURSIVE fitted AS (
    SELECT 0 AS iteration, userid, movieid, rating, avg(rating) OVER () AS overall,
           0::DOUBLE AS film_offset, 0::DOUBLE AS user_offset
    FROM current_ratings
    UNION ALL
    SELECT *, sum(rating - overall - new_offset) OVER by_user / (count(*) OVER by_user + 5)
    FROM (
        SELECT iteration + 1, userid, movieid, rating, overall,
               sum(rating - overall - user_offset) OVER by_film / (count(*) OVER by_film + 5) AS new_offset
        FROM fitted
        WHERE iteration < 5
        WINDOW by_film AS (PARTITION BY movieid)
    )
    WINDOW by_user AS (PARTITION BY userid)
)
SELECT movieid, count(*) AS raters, avg(rating) AS mean_rating, max(overall + film_offset) AS adjusted_rating
FROM fitted
WHERE iteration = 5
GROUP BY movieid
