-- uses: typed_movie_table, castcrew_table, name_table
SELECT name_id, category, (SELECT min(name) FROM name_table WHERE name_id = credit.name_id) AS name,
       count(*) AS films, min(release_year) AS first_year, max(release_year) AS last_year,
       avg(average_rating) AS mean_rating,
       first(imdb_id ORDER BY average_rating DESC, imdb_id) FILTER (average_rating IS NOT NULL) AS best_imdb_id
FROM (SELECT DISTINCT * FROM castcrew_table) AS credit
JOIN typed_movie_table USING (imdb_id)
GROUP BY name_id, category
