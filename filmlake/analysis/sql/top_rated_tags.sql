-- uses: movie_table, usertag_table
SELECT tag, count(*) AS tag_count
FROM usertag_table JOIN movie_table USING (imdb_id)
WHERE average_rating >= 9
GROUP BY tag
ORDER BY tag_count DESC, tag NULLS FIRST
