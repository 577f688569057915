-- uses: blended_movies
SELECT imdb_id, ml_num_ratings, average_rating FROM blended_movies
