-- uses: valid_ratings
SELECT userid, movieid, tag, TRY_CAST("timestamp" AS BIGINT) AS tagged_at, rating, rated_at
FROM site_tags JOIN valid_ratings USING (userid, movieid)
WHERE tag IS NOT NULL AND regexp_full_match("timestamp", '[0-9]{1,10}') AND abs(tagged_at - rated_at) <= 3600
