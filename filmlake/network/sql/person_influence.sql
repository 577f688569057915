WITH RECURSIVE credits AS (
    SELECT DISTINCT nconst, tconst FROM title_principals
), scores AS (
    SELECT 0 AS iteration, nconst, count(*) AS titles, 1::DOUBLE AS influence FROM credits GROUP BY nconst
    UNION ALL
    SELECT iteration + 1, nconst, titles, 0.15 + 0.85 * sum(share)
    FROM (
        SELECT *, avg(influence / titles) OVER (PARTITION BY tconst) AS share
        FROM scores JOIN credits USING (nconst)
        WHERE iteration < 10
    )
    GROUP BY iteration, nconst, titles
)
SELECT nconst, titles, influence FROM scores WHERE iteration = 10
