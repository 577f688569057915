-- uses: typed_movie_table, castcrew_table
WITH directors AS (
    SELECT DISTINCT imdb_id, name_id AS director_id FROM castcrew_table WHERE category = 'director'
), performers AS (
    SELECT DISTINCT imdb_id, name_id AS performer_id FROM castcrew_table WHERE category IN ('actor', 'actress')
)
SELECT director_id, performer_id, count(*) AS films, avg(average_rating) AS mean_rating
FROM typed_movie_table JOIN directors USING (imdb_id) JOIN performers USING (imdb_id)
WHERE director_id <> performer_id
GROUP BY director_id, performer_id
HAVING count(*) >= 2
