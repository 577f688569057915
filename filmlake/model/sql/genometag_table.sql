-- uses: parsed_scores
SELECT imdbid AS imdb_id, tag, relevance
FROM parsed_scores JOIN site_links USING (movieid) JOIN genome_tags USING (tagid)
