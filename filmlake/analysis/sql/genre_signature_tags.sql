-- uses: usertag_table, moviegenre_table
WITH described AS (
    SELECT DISTINCT imdb_id, genre, tag FROM usertag_table JOIN moviegenre_table USING (imdb_id) WHERE tag IS NOT NULL
), pairs AS (
    SELECT genre, tag, films,
           films * (SELECT count(DISTINCT imdb_id) FROM described) / (genre_films * tag_films) AS lift
    FROM (SELECT genre, tag, count(*) AS films FROM described GROUP BY genre, tag)
    JOIN (SELECT genre, count(DISTINCT imdb_id) AS genre_films FROM described GROUP BY genre) USING (genre)
    JOIN (SELECT tag, count(DISTINCT imdb_id) AS tag_films FROM described GROUP BY tag) USING (tag)
    WHERE films >= 3
)
SELECT genre, (row_number() OVER (PARTITION BY genre ORDER BY lift DESC, films DESC, tag))::INTEGER AS position,
       tag, films, lift
FROM pairs
QUALIFY position <= 10
