-- uses: parsed_ratings
SELECT userid, movieid, stars AS rating, rated_at, DATE '1970-01-01' + (rated_at // 86400)::INTEGER AS day
FROM parsed_ratings
WHERE stars BETWEEN 0.5 AND 5 AND rated_at IS NOT NULL
