-- uses: site_match_forms, catalogue_match_forms
WITH titles AS (
    SELECT *, regexp_replace(tconst, '[^0-9]', '', 'g') AS imdbid
    FROM catalogue_match_forms
    QUALIFY row_number() OVER (PARTITION BY imdbid ORDER BY tconst) = 1
)
SELECT link.movieid, tconst,
       CASE WHEN tconst IS NULL THEN 'no_title'
            WHEN film.movieid IS NULL THEN 'no_site_film'
            WHEN (site_form = form) IS NOT TRUE THEN 'title_differs'
            WHEN site_year <> year THEN 'year_differs'
            WHEN titletype IS DISTINCT FROM 'movie' THEN 'not_a_movie'
            ELSE 'agrees' END AS verdict
FROM site_links AS link
LEFT JOIN titles USING (imdbid)
LEFT JOIN site_match_forms AS film ON film.movieid = link.movieid
