-- uses: parsed_ratings
SELECT userid, movieid, rating, "timestamp",
       CASE WHEN rating IS NULL THEN 'missing_rating'
            WHEN stars IS NULL THEN 'bad_rating'
            WHEN stars < 0.5 OR stars > 5 THEN 'off_scale'
            WHEN rated_at IS NULL THEN 'bad_time' END AS reason
FROM parsed_ratings
WHERE reason IS NOT NULL
