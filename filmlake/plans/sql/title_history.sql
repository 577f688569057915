WITH records AS (
    SELECT * FROM title_updates WHERE regexp_matches(tconst, '[0-9]')
    QUALIFY row_number() OVER (PARTITION BY tconst, changed ORDER BY updateid DESC) = 1
    UNION ALL BY NAME
    SELECT * FROM title_basics
), versions AS (
    SELECT *, [titletype, primarytitle, startyear, runtimeminutes, genres] AS fields
    FROM records
    QUALIFY fields IS DISTINCT FROM lag(fields) OVER (PARTITION BY tconst ORDER BY changed NULLS FIRST)
)
SELECT tconst, (row_number() OVER in_order)::INTEGER AS version_no,
       titletype, primarytitle, startyear, runtimeminutes, genres,
       changed AS valid_from, lead(changed) OVER in_order AS valid_to
FROM versions
WINDOW in_order AS (PARTITION BY tconst ORDER BY changed NULLS FIRST)
