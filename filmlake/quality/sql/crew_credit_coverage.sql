WITH listed AS (
    SELECT tconst, unnest(string_split(directors, ',')) AS nconst, 'director' AS role FROM title_crew
    UNION
    SELECT tconst, unnest(string_split(writers, ',')), 'writer' FROM title_crew
), crew AS (
    SELECT *, true AS in_crew FROM listed WHERE nconst NOT IN ('', '\N')
), credits AS (
    SELECT DISTINCT tconst, nconst, category AS role, true AS in_credits
    FROM title_principals
    WHERE category IN ('director', 'writer')
)
SELECT titletype, role, count(*) FILTER (in_crew AND in_credits) AS in_both,
       count(*) FILTER (in_credits IS NULL) AS crew_only, count(*) FILTER (in_crew IS NULL) AS credits_only
FROM (SELECT * FROM crew FULL JOIN credits USING (tconst, nconst, role))
LEFT JOIN title_basics USING (tconst)
GROUP BY titletype, role
