-- uses: movie_base, parsed_ratings, valid_ratings, rating_bursts
WITH withdrawn AS (
    SELECT userid
    FROM valid_ratings LEFT JOIN rating_bursts USING (movieid, day)
    GROUP BY userid
    HAVING count(DISTINCT movieid) = 1 AND count(prior_ratings) > 0
), logs AS (
    SELECT 'old' AS state, * FROM parsed_ratings
    UNION ALL
    SELECT 'new', * FROM parsed_ratings ANTI JOIN withdrawn USING (userid)
), site AS (
    SELECT state, movieid, sum(stars) / count(stars) AS site_mean, count(*) AS site_votes
    FROM logs SEMI JOIN site_movies USING (movieid)
    GROUP BY state, movieid
), movies AS MATERIALIZED (
    SELECT row_number() OVER () AS movie_row, imdb_id, movieid,
           CASE WHEN regexp_full_match(averagerating, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                THEN TRY_CAST(averagerating AS DOUBLE) END AS mean,
           CASE WHEN regexp_full_match(numvotes, ' *[+-]?[0-9]+ *') THEN TRY_CAST(numvotes AS INTEGER) END AS votes
    FROM movie_base
    LEFT JOIN title_ratings ON regexp_replace(tconst, '[^0-9]', '', 'g') = imdb_id
    LEFT JOIN site_links ON imdbid = imdb_id
), blends AS (
    SELECT movie_row, imdb_id, state, site_votes,
           round((CASE [list_count([mean, votes]), list_count([site_mean, site_votes])]
               WHEN [2, 0] THEN mean
               WHEN [0, 2] THEN site_mean
               WHEN [2, 2] THEN mean * (votes::DOUBLE / nullif(votes + site_votes, 0))
                              + site_mean * 2 * (site_votes::DOUBLE / nullif(votes + site_votes, 0))
           END)::VARCHAR::DECIMAL(38, 20), 1)::VARCHAR::DOUBLE AS rating
    FROM (SELECT *, unnest(['old', 'new']) AS state FROM movies) LEFT JOIN site USING (state, movieid)
)
SELECT earlier.imdb_id, coalesce(earlier.site_votes, 0) - coalesce(later.site_votes, 0) AS removed_ratings,
       later.site_votes::INTEGER AS ml_num_ratings, earlier.rating AS old_rating, later.rating AS average_rating
FROM blends earlier JOIN blends later USING (movie_row)
WHERE earlier.state = 'old' AND later.state = 'new'
