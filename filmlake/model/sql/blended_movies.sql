-- uses: movie_rating_inputs
-- The blend inputs with both blends. Rounding goes through text, as it applies to the shortest decimal form.
WITH known AS (
    SELECT *, imdb_num_ratings::BIGINT + ml_num_ratings AS both_votes,
           list_count([imdb_avg_rating, imdb_num_ratings]) AS from_catalogue,
           list_count([ml_avg_rating, ml_num_ratings]) AS from_site
    FROM movie_rating_inputs
), unrounded AS (
    SELECT *,
           CASE [from_catalogue, from_site]
               WHEN [2, 0] THEN imdb_avg_rating
               WHEN [0, 2] THEN ml_avg_rating
               WHEN [2, 2] THEN imdb_avg_rating * (imdb_num_ratings::DOUBLE / nullif(both_votes, 0))
                              + ml_avg_rating * 2 * (ml_num_ratings::DOUBLE / nullif(both_votes, 0))
           END AS blend
    FROM known
)
SELECT * EXCLUDE (both_votes, from_catalogue, from_site, blend),
       round(blend::VARCHAR::DECIMAL(38, 20), 1)::VARCHAR::DOUBLE AS average_rating,
       round((blend * if(from_catalogue = 0, 2, 1))::VARCHAR::DECIMAL(38, 20), 1)::VARCHAR::DOUBLE AS ten_point_rating
FROM unrounded
