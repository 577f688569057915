-- The least id spreads from title to title until nobody's label falls any further.
WITH RECURSIVE labels(nconst, component) USING KEY (nconst) AS (
    SELECT DISTINCT nconst, nconst FROM title_principals
    UNION ALL
    SELECT credit.nconst, min(offer.component)
    FROM (
        SELECT tconst, min(component) AS component FROM labels JOIN title_principals USING (nconst) GROUP BY tconst
    ) AS offer
    JOIN title_principals AS credit USING (tconst)
    JOIN recurring.labels AS held ON held.nconst = credit.nconst
    WHERE offer.component < held.component
    GROUP BY credit.nconst
)
SELECT nconst, component, count(*) OVER (PARTITION BY component) AS members FROM labels
