SELECT regexp_replace(tconst, '[^0-9]', '', 'g') AS imdb_id, primarytitle AS title,
       startyear AS release_year, runtimeminutes AS length_minutes, isadult AS is_adult
FROM title_basics
WHERE titletype = 'movie'
