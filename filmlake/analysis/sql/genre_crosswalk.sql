-- uses: filter_title_type
WITH films AS (
    SELECT movieid, site.genres AS site_list, catalogue.genres AS catalogue_list
    FROM site_movies AS site
    JOIN site_links USING (movieid)
    JOIN filter_title_type AS catalogue ON regexp_replace(tconst, '[^0-9]', '', 'g') = imdbid
), site AS (
    SELECT site_genre, list(DISTINCT movieid) AS site_films
    FROM (SELECT movieid, unnest(string_split(site_list, '|')) AS site_genre FROM films)
    WHERE site_genre NOT IN ('', '\N')
    GROUP BY site_genre
), catalogue AS (
    SELECT catalogue_genre, list(DISTINCT movieid) AS catalogue_films
    FROM (SELECT movieid, unnest(string_split(catalogue_list, ',')) AS catalogue_genre FROM films)
    WHERE catalogue_genre NOT IN ('', '\N')
    GROUP BY catalogue_genre
)
SELECT site_genre, catalogue_genre, len(list_intersect(site_films, catalogue_films)) AS shared,
       shared / len(list_distinct(site_films || catalogue_films)) AS jaccard
FROM site JOIN catalogue ON list_has_any(site_films, catalogue_films)
QUALIFY row_number() OVER (PARTITION BY site_genre ORDER BY jaccard DESC, catalogue_genre) = 1
