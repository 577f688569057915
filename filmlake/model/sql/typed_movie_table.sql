-- uses: blended_movies
SELECT imdb_id, nullif(title, '\N') AS title,
       TRY_CAST(regexp_extract(release_year, '^[0-9]{1,9}$') AS INTEGER) AS release_year,
       TRY_CAST(regexp_extract(length_minutes, '^[0-9]{1,9}$') AS INTEGER) AS length_minutes,
       CASE is_adult WHEN '1' THEN true WHEN '0' THEN false END AS is_adult,
       ten_point_rating AS average_rating,
       CASE WHEN ten_point_rating IS NOT NULL
            THEN coalesce(imdb_num_ratings, 0)::BIGINT + coalesce(ml_num_ratings, 0) END AS votes
FROM blended_movies
