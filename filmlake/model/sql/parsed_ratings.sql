-- Every rating action with its rating as a number and its time as seconds, each null if unreadable.
SELECT *,
       CASE WHEN regexp_full_match(rating, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN TRY_CAST(rating AS DOUBLE) END AS stars,
       CASE WHEN regexp_full_match("timestamp", '[0-9]{1,10}')
            THEN TRY_CAST("timestamp" AS BIGINT) END AS rated_at
FROM site_ratings
