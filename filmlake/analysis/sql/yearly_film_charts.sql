-- uses: typed_movie_table
SELECT release_year,
       (row_number() OVER (
           PARTITION BY release_year ORDER BY average_rating DESC, votes DESC, imdb_id, title NULLS FIRST
       ))::INTEGER AS position,
       imdb_id, title, average_rating, votes
FROM typed_movie_table
WHERE release_year IS NOT NULL AND votes >= 100
QUALIFY position <= 10
