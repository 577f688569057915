-- uses: typed_movie_table, moviegenre_table
WITH movies AS (
    SELECT imdb_id, release_year // 10 * 10 AS decade, votes, average_rating FROM typed_movie_table
), by_genre AS (
    SELECT * FROM movies LEFT JOIN moviegenre_table USING (imdb_id)
), members AS (
    SELECT 'genre_decade' AS level, genre, decade, votes, average_rating FROM by_genre
    UNION ALL SELECT 'genre', genre, NULL, votes, average_rating FROM by_genre
    UNION ALL SELECT 'decade', NULL, decade, votes, average_rating FROM movies
    UNION ALL SELECT 'all', NULL, NULL, votes, average_rating FROM movies
)
SELECT level, genre, decade, count(*) AS films, coalesce(sum(votes), 0)::BIGINT AS votes,
       avg(average_rating) AS mean_rating
FROM members
GROUP BY level, genre, decade
