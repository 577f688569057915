-- uses: split_title_year
SELECT movieid, strict_year AS site_year,
       regexp_replace(regexp_replace(lower(split_part(trim(site_movies.title, ' '), ' (', 1)), '^(the|a) ', ''),
                      ', (the|a)$', '') AS site_form
FROM site_movies JOIN split_title_year USING (movieid)
