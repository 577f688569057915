-- uses: movie_table, moviegenre_table, name_table, castcrew_table, usertag_table, genometag_table
SELECT release_year, count(*) AS films,
       count(*) FILTER (imdb_id IN (SELECT imdb_id FROM moviegenre_table)) AS with_genre,
       count(*) FILTER (imdb_id IN (SELECT imdb_id FROM usertag_table)) AS with_usertag,
       count(*) FILTER (imdb_id IN (SELECT imdb_id FROM genometag_table)) AS with_genome,
       count(*) FILTER (imdb_id IN (
           SELECT imdb_id FROM castcrew_table JOIN name_table USING (name_id) WHERE category = 'director'
       )) AS with_director
FROM movie_table
GROUP BY release_year
