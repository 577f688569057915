-- uses: site_match_forms, catalogue_match_forms
-- Texts are within one edit if, at some place, they agree before it and after at most one character of each.
WITH candidates AS (
    SELECT movieid, tconst, (site_form <> form)::INTEGER AS edits, abs(year - site_year) AS year_gap
    FROM site_match_forms
    JOIN catalogue_match_forms ON year BETWEEN site_year - 1 AND site_year + 1
    WHERE titletype = 'movie' AND site_form <> '' AND form <> ''
      AND movieid NOT IN (SELECT movieid FROM site_links WHERE imdbid IS NOT NULL)
      AND CASE WHEN abs(length(form) - length(site_form)) <= 1 THEN list_bool_or([
              left(form, place) = left(site_form, place)
              AND (substr(form, place + 2) IN (substr(site_form, place + 1), substr(site_form, place + 2))
                   OR substr(form, place + 1) = substr(site_form, place + 2))
              FOR place IN range(length(form) + 1)
          ]) END
)
SELECT *, count(*) OVER (PARTITION BY movieid) AS candidates
FROM candidates
QUALIFY row_number() OVER (PARTITION BY movieid ORDER BY edits, year_gap, tconst) = 1
