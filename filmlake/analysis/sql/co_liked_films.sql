-- uses: current_ratings
WITH likes AS (
    SELECT userid, movieid, count(*) OVER (PARTITION BY movieid) AS fans FROM current_ratings WHERE rating >= 4
), pairs AS (
    SELECT one.movieid, other.movieid AS other_movieid, count(*) AS shared,
           count(*) / (one.fans + other.fans - count(*)) AS jaccard
    FROM likes AS one JOIN likes AS other ON other.userid = one.userid AND other.movieid <> one.movieid
    GROUP BY one.movieid, other.movieid, one.fans, other.fans
    HAVING count(*) >= 3
)
SELECT movieid, (row_number() OVER (PARTITION BY movieid ORDER BY jaccard DESC, other_movieid))::INTEGER AS position,
       other_movieid, shared, jaccard
FROM pairs
QUALIFY position <= 10
