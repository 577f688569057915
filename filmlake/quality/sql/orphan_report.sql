-- uses: movie_table, moviegenre_table, name_table, castcrew_table, usertag_table, genometag_table
WITH children AS (
    SELECT 'moviegenre.imdb_id' AS relation, imdb_id AS id, imdb_id IN (SELECT imdb_id FROM movie_table) AS found
    FROM moviegenre_table
    UNION ALL SELECT 'castcrew.imdb_id', imdb_id, imdb_id IN (SELECT imdb_id FROM movie_table) FROM castcrew_table
    UNION ALL SELECT 'usertag.imdb_id', imdb_id, imdb_id IN (SELECT imdb_id FROM movie_table) FROM usertag_table
    UNION ALL SELECT 'genometag.imdb_id', imdb_id, imdb_id IN (SELECT imdb_id FROM movie_table) FROM genometag_table
    UNION ALL SELECT 'castcrew.name_id', name_id, name_id IN (SELECT name_id FROM name_table) FROM castcrew_table
    UNION ALL SELECT 'site_ratings.movieid', movieid, movieid IN (SELECT movieid FROM site_links) FROM site_ratings
    UNION ALL SELECT 'site_tags.movieid', movieid, movieid IN (SELECT movieid FROM site_links) FROM site_tags
    UNION ALL SELECT 'genome_scores.movieid', movieid, movieid IN (SELECT movieid FROM site_links) FROM genome_scores
    UNION ALL SELECT 'genome_scores.tagid', tagid, tagid IN (SELECT tagid FROM genome_tags) FROM genome_scores
), relations AS (
    SELECT unnest([
        'moviegenre.imdb_id', 'castcrew.imdb_id', 'usertag.imdb_id', 'genometag.imdb_id', 'castcrew.name_id',
        'site_ratings.movieid', 'site_tags.movieid', 'genome_scores.movieid', 'genome_scores.tagid'
    ]) AS relation
)
SELECT relations.relation, count(children.relation) AS child_rows,
       count(children.relation) FILTER (found IS NOT TRUE) AS orphan_rows,
       count(DISTINCT id) FILTER (found IS NOT TRUE) AS orphan_keys
FROM relations LEFT JOIN children ON children.relation = relations.relation
GROUP BY relations.relation
