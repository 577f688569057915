-- uses: explode_genres, split_genres_pipe
SELECT imdb_id, genre FROM explode_genres WHERE genre <> '\N'
UNION
SELECT imdbid, genre FROM split_genres_pipe JOIN site_links USING (movieid) WHERE genre <> '\N'
