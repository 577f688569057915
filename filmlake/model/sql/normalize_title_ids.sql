SELECT source, tconst, regexp_replace(tconst, '[^0-9]', '', 'g') AS imdb_id
FROM (
    SELECT 'title_basics' AS source, tconst FROM title_basics
    UNION ALL SELECT 'title_principals', tconst FROM title_principals
    UNION ALL SELECT 'title_ratings', tconst FROM title_ratings
)
