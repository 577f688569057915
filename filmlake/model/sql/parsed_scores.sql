-- Every attribute score as a double and as a float, null if it is not a number.
SELECT movieid, tagid, TRY_CAST(readable AS DOUBLE) AS score, TRY_CAST(readable AS FLOAT) AS relevance
FROM (
    SELECT movieid, tagid,
           CASE WHEN regexp_full_match(relevance, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                THEN relevance END AS readable
    FROM genome_scores
)
