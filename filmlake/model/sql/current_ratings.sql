-- uses: valid_ratings
SELECT userid, movieid, rating, rated_at, count(*) OVER (PARTITION BY userid, movieid) AS versions
FROM (SELECT DISTINCT * FROM valid_ratings)
QUALIFY row_number() OVER (PARTITION BY userid, movieid ORDER BY rated_at DESC, rating DESC) = 1
