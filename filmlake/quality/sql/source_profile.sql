-- Each table gets one extra row of weight 0, so that an empty table's columns are listed too.
WITH cells AS (
    SELECT 'title_basics' AS source, * FROM (
        SELECT 1 AS weight, COLUMNS(*)::VARCHAR FROM title_basics UNION ALL BY NAME SELECT 0 AS weight
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (weight))))
    UNION ALL
    SELECT 'title_ratings' AS source, * FROM (
        SELECT 1 AS weight, COLUMNS(*)::VARCHAR FROM title_ratings UNION ALL BY NAME SELECT 0 AS weight
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (weight))))
    UNION ALL
    SELECT 'title_principals' AS source, * FROM (
        SELECT 1 AS weight, COLUMNS(*)::VARCHAR FROM title_principals UNION ALL BY NAME SELECT 0 AS weight
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (weight))))
    UNION ALL
    SELECT 'title_crew' AS source, * FROM (
        SELECT 1 AS weight, COLUMNS(*)::VARCHAR FROM title_crew UNION ALL BY NAME SELECT 0 AS weight
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (weight))))
    UNION ALL
    SELECT 'name_basics' AS source, * FROM (
        SELECT 1 AS weight, COLUMNS(*)::VARCHAR FROM name_basics UNION ALL BY NAME SELECT 0 AS weight
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (weight))))
    UNION ALL
    SELECT 'site_movies' AS source, * FROM (
        SELECT 1 AS weight, COLUMNS(*)::VARCHAR FROM site_movies UNION ALL BY NAME SELECT 0 AS weight
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (weight))))
    UNION ALL
    SELECT 'site_links' AS source, * FROM (
        SELECT 1 AS weight, COLUMNS(*)::VARCHAR FROM site_links UNION ALL BY NAME SELECT 0 AS weight
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (weight))))
    UNION ALL
    SELECT 'site_ratings' AS source, * FROM (
        SELECT 1 AS weight, COLUMNS(*)::VARCHAR FROM site_ratings UNION ALL BY NAME SELECT 0 AS weight
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (weight))))
    UNION ALL
    SELECT 'site_tags' AS source, * FROM (
        SELECT 1 AS weight, COLUMNS(*)::VARCHAR FROM site_tags UNION ALL BY NAME SELECT 0 AS weight
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (weight))))
    UNION ALL
    SELECT 'genome_scores' AS source, * FROM (
        SELECT 1 AS weight, COLUMNS(*)::VARCHAR FROM genome_scores UNION ALL BY NAME SELECT 0 AS weight
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (weight))))
    UNION ALL
    SELECT 'genome_tags' AS source, * FROM (
        SELECT 1 AS weight, COLUMNS(*)::VARCHAR FROM genome_tags UNION ALL BY NAME SELECT 0 AS weight
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (weight))))
)
SELECT source, column_name, sum(weight)::BIGINT AS row_count,
       (sum(weight) - count(value))::BIGINT AS null_count,
       count(*) FILTER (value = '\N') AS marker_count,
       count(DISTINCT value) AS distinct_count, max(length(value))::INTEGER AS max_length
FROM cells
GROUP BY source, column_name
