WITH winners AS (
    SELECT * FROM (
        SELECT * FROM title_updates WHERE regexp_matches(tconst, '[0-9]')
        UNION ALL BY NAME
        SELECT * FROM title_basics
    )
    QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY changed DESC NULLS LAST, updateid DESC) = 1
)
SELECT tconst, primarytitle AS title, startyear AS release_year, runtimeminutes AS length_minutes,
       isadult AS is_adult, genres, updateid
FROM winners
WHERE titletype = 'movie'
