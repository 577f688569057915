SELECT source, nconst, regexp_replace(nconst, '[^0-9]', '', 'g') AS name_id
FROM (
    SELECT 'name_basics' AS source, nconst FROM name_basics
    UNION ALL SELECT 'title_principals', nconst FROM title_principals
)
