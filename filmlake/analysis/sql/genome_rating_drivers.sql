-- uses: genometag_table, typed_movie_table
SELECT tag, count(*) AS films,
       CASE WHEN count(*) >= 3 AND min(relevance) < max(relevance) AND min(average_rating) < max(average_rating)
            THEN corr(relevance, average_rating) END AS correlation,
       avg(relevance) FILTER (average_rating >= 9) AS top_relevance,
       avg(relevance) FILTER (average_rating < 9) AS other_relevance
FROM genometag_table JOIN typed_movie_table USING (imdb_id)
WHERE relevance IS NOT NULL AND average_rating IS NOT NULL
GROUP BY tag
