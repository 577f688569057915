-- uses: typed_movie_table, moviegenre_table, castcrew_table, name_table, usertag_table, genometag_table
SELECT imdb_id, title, release_year, average_rating, votes,
       (SELECT string_agg(genre, '|' ORDER BY genre) FROM moviegenre_table WHERE imdb_id = movie.imdb_id) AS genres,
       (SELECT string_agg(DISTINCT name, '|' ORDER BY name)
        FROM castcrew_table JOIN name_table USING (name_id)
        WHERE imdb_id = movie.imdb_id AND category = 'director') AS directors,
       (SELECT count(*) FROM usertag_table WHERE imdb_id = movie.imdb_id) AS tag_count,
       (SELECT tag FROM usertag_table WHERE imdb_id = movie.imdb_id AND tag IS NOT NULL
        GROUP BY tag ORDER BY count(*) DESC, tag LIMIT 1) AS top_tag,
       (SELECT string_agg(tag, '|' ORDER BY relevance DESC, tag) FROM (
            SELECT tag, relevance FROM genometag_table WHERE imdb_id = movie.imdb_id AND relevance IS NOT NULL
            ORDER BY relevance DESC, tag LIMIT 3
       )) AS top_attributes
FROM typed_movie_table AS movie
