-- uses: filter_title_type, weekly_title_upsert
WITH compared AS (
    SELECT coalesce(earlier.tconst, later.tconst) AS tconst,
           CASE WHEN earlier.tconst IS NULL THEN 'added'
                WHEN later.tconst IS NULL THEN 'removed'
                ELSE 'changed' END AS change_type,
           concat_ws(',',
               CASE WHEN primarytitle IS DISTINCT FROM title THEN 'title' END,
               CASE WHEN startyear IS DISTINCT FROM release_year THEN 'release_year' END,
               CASE WHEN runtimeminutes IS DISTINCT FROM length_minutes THEN 'length_minutes' END,
               CASE WHEN isadult IS DISTINCT FROM is_adult THEN 'is_adult' END,
               CASE WHEN earlier.genres IS DISTINCT FROM later.genres THEN 'genres' END) AS fields
    FROM filter_title_type AS earlier
    FULL JOIN weekly_title_upsert AS later ON earlier.tconst = later.tconst
)
SELECT tconst, change_type, CASE WHEN change_type = 'changed' THEN fields END AS changed_fields
FROM compared
WHERE change_type <> 'changed' OR fields <> ''
