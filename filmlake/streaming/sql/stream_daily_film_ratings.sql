-- uses: valid_ratings
SELECT movieid, day, count(*) AS ratings, avg(rating) AS mean_rating
FROM (SELECT DISTINCT * FROM valid_ratings)
GROUP BY movieid, day
