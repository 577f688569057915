SELECT imdbid AS imdb_id, tag, "timestamp" FROM site_tags JOIN site_links USING (movieid)
