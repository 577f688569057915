-- uses: valid_ratings
WITH tags AS (
    SELECT *, TRY_CAST("timestamp" AS BIGINT) AS tagged_at
    FROM (SELECT DISTINCT * FROM site_tags WHERE tag IS NOT NULL AND regexp_full_match("timestamp", '[0-9]{1,10}'))
), ratings AS (
    SELECT userid, movieid, rated_at, max(rating) AS rating FROM valid_ratings GROUP BY ALL
)
SELECT tag, count(*) AS uses, count(rating) AS rated_uses, avg(rating) AS mean_rating
FROM tags
ASOF LEFT JOIN ratings ON ratings.userid = tags.userid AND ratings.movieid = tags.movieid AND tagged_at >= rated_at
GROUP BY tag
