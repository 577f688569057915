SELECT source, key_value,
       CASE WHEN key_value IS NULL THEN 'null' WHEN key_value = '' THEN 'blank' ELSE 'repeated' END AS problem,
       count(*) AS row_count
FROM (
    SELECT 'site_links' AS source, imdbid AS key_value FROM site_links
    UNION ALL SELECT 'title_basics', regexp_replace(tconst, '[^0-9]', '', 'g') FROM title_basics
    UNION ALL SELECT 'title_ratings', regexp_replace(tconst, '[^0-9]', '', 'g') FROM title_ratings
    UNION ALL SELECT 'title_updates', regexp_replace(tconst, '[^0-9]', '', 'g') FROM title_updates
    UNION ALL SELECT 'name_basics', regexp_replace(nconst, '[^0-9]', '', 'g') FROM name_basics
)
GROUP BY source, key_value
HAVING coalesce(key_value, '') = '' OR count(*) > 1
