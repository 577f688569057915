SELECT source_column, value, count(*) AS row_count
FROM (
    SELECT 'title_basics.titletype' AS source_column, titletype AS value FROM title_basics
    UNION ALL SELECT 'title_ratings.averagerating', averagerating FROM title_ratings
    UNION ALL SELECT 'site_ratings.rating', rating FROM site_ratings
)
GROUP BY source_column, value
