SELECT regexp_replace(tconst, '[^0-9]', '', 'g') AS imdb_id, unnest(string_split(genres, ',')) AS genre
FROM title_basics
WHERE titletype = 'movie'
