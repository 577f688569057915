-- uses: current_ratings
SELECT movieid, count(*) AS raters, avg(rating) AS mean_rating, max(rated_at) AS last_rated_at
FROM current_ratings
GROUP BY movieid
