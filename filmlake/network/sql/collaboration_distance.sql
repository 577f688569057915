WITH RECURSIVE reached(nconst, distance, via) USING KEY (nconst) AS (
    (
        SELECT nconst, 0, NULL::VARCHAR FROM title_principals
        GROUP BY nconst ORDER BY count(DISTINCT tconst) DESC, nconst LIMIT 1
    )
    UNION ALL
    SELECT partner.nconst, min(reached.distance) + 1, min(reached.nconst)
    FROM reached
    JOIN title_principals AS own ON own.nconst = reached.nconst
    JOIN title_principals AS partner ON partner.tconst = own.tconst
    WHERE partner.nconst NOT IN (SELECT nconst FROM recurring.reached)
    GROUP BY partner.nconst
)
SELECT * FROM (SELECT DISTINCT nconst FROM title_principals) LEFT JOIN reached USING (nconst)
