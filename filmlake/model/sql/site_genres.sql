-- uses: split_genres_pipe
SELECT DISTINCT movieid, genre FROM split_genres_pipe WHERE genre <> ''
