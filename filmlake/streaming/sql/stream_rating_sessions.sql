-- uses: valid_ratings
WITH openings AS (
    SELECT userid, rated_at AS started_at
    FROM (SELECT DISTINCT userid, rated_at FROM valid_ratings)
    QUALIFY coalesce(rated_at - lag(rated_at) OVER (PARTITION BY userid ORDER BY rated_at) > 1800, true)
)
SELECT openings.userid, started_at, max(rated_at) AS ended_at, count(*) AS ratings, avg(rating) AS mean_rating
FROM valid_ratings ASOF JOIN openings ON openings.userid = valid_ratings.userid AND rated_at >= started_at
GROUP BY openings.userid, started_at
