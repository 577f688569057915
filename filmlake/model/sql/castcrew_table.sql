SELECT regexp_replace(nconst, '[^0-9]', '', 'g') AS name_id,
       regexp_replace(tconst, '[^0-9]', '', 'g') AS imdb_id, category
FROM title_principals
