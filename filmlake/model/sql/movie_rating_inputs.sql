-- uses: movie_base, rating_rollup
WITH catalogue AS (
    SELECT regexp_replace(tconst, '[^0-9]', '', 'g') AS imdb_id,
           CASE WHEN regexp_full_match(averagerating, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                THEN TRY_CAST(averagerating AS DOUBLE) END AS imdb_avg_rating,
           CASE WHEN regexp_full_match(numvotes, ' *[+-]?[0-9]+ *')
                THEN TRY_CAST(numvotes AS INTEGER) END AS imdb_num_ratings
    FROM title_ratings
), site AS (
    SELECT imdbid AS imdb_id, average_rating AS ml_avg_rating, ratings::INTEGER AS ml_num_ratings
    FROM site_links
    LEFT JOIN (SELECT * FROM rating_rollup SEMI JOIN site_movies USING (movieid)) USING (movieid)
)
SELECT * FROM movie_base LEFT JOIN catalogue USING (imdb_id) LEFT JOIN site USING (imdb_id)
