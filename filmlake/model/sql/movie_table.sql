-- uses: blended_movies
SELECT imdb_id, title, release_year, length_minutes, is_adult, average_rating FROM blended_movies
