WITH tags AS (
    SELECT *, trim(regexp_replace(lower(tag), '[\t-\r ]+', ' ', 'g'), ' ') AS normal_form,
           count(*) OVER (PARTITION BY tag) AS spelling_uses
    FROM site_tags
)
SELECT normal_form, first(tag ORDER BY spelling_uses DESC, tag) AS label, count(DISTINCT tag) AS spellings,
       count(*) AS uses, count(DISTINCT movieid) AS films, count(DISTINCT userid) AS taggers
FROM tags
WHERE normal_form <> ''
GROUP BY normal_form
