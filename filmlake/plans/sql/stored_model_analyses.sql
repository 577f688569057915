-- uses: quality_report, top_movies, top_genres, top_rated_tags, table_counts
SELECT analysis, place::INTEGER AS position, item, title, rating, row_count
FROM (
    SELECT 'top_movies' AS analysis, imdb_id AS item, title, average_rating AS rating,
           row_number() OVER (ORDER BY average_rating DESC, imdb_id) AS place
    FROM top_movies
    UNION ALL BY NAME
    SELECT 'top_genres' AS analysis, genre AS item, avg_rating AS rating,
           row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, genre) AS place
    FROM top_genres
    UNION ALL BY NAME
    SELECT 'top_rated_tags' AS analysis, tag AS item, tag_count AS row_count,
           row_number() OVER (ORDER BY tag_count DESC, tag NULLS FIRST) AS place
    FROM top_rated_tags
    UNION ALL BY NAME
    SELECT 'table_counts' AS analysis, table_name AS item, row_count,
           list_position(['usertag', 'movie', 'name'], table_name) AS place
    FROM table_counts
)
WHERE (SELECT bool_and(passed) FROM quality_report)
