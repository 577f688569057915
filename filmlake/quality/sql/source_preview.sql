SELECT 'title_basics' AS source, (row_number() OVER ())::INTEGER AS position, concat_ws(chr(9), *COLUMNS(*)) AS line
FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM (FROM title_basics ORDER BY ALL NULLS FIRST LIMIT 10))
UNION ALL
SELECT 'title_ratings' AS source, (row_number() OVER ())::INTEGER AS position, concat_ws(chr(9), *COLUMNS(*)) AS line
FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM (FROM title_ratings ORDER BY ALL NULLS FIRST LIMIT 10))
UNION ALL
SELECT 'title_principals' AS source, (row_number() OVER ())::INTEGER AS position, concat_ws(chr(9), *COLUMNS(*)) AS line
FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM (FROM title_principals ORDER BY ALL NULLS FIRST LIMIT 10))
UNION ALL
SELECT 'title_crew' AS source, (row_number() OVER ())::INTEGER AS position, concat_ws(chr(9), *COLUMNS(*)) AS line
FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM (FROM title_crew ORDER BY ALL NULLS FIRST LIMIT 10))
UNION ALL
SELECT 'name_basics' AS source, (row_number() OVER ())::INTEGER AS position, concat_ws(chr(9), *COLUMNS(*)) AS line
FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM (FROM name_basics ORDER BY ALL NULLS FIRST LIMIT 10))
UNION ALL
SELECT 'site_movies' AS source, (row_number() OVER ())::INTEGER AS position, concat_ws(chr(9), *COLUMNS(*)) AS line
FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM (FROM site_movies ORDER BY ALL NULLS FIRST LIMIT 5))
UNION ALL
SELECT 'site_links' AS source, (row_number() OVER ())::INTEGER AS position, concat_ws(chr(9), *COLUMNS(*)) AS line
FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM (FROM site_links ORDER BY ALL NULLS FIRST LIMIT 5))
UNION ALL
SELECT 'site_ratings' AS source, (row_number() OVER ())::INTEGER AS position, concat_ws(chr(9), *COLUMNS(*)) AS line
FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM (FROM site_ratings ORDER BY ALL NULLS FIRST LIMIT 5))
UNION ALL
SELECT 'site_tags' AS source, (row_number() OVER ())::INTEGER AS position, concat_ws(chr(9), *COLUMNS(*)) AS line
FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM (FROM site_tags ORDER BY ALL NULLS FIRST LIMIT 5))
UNION ALL
SELECT 'genome_scores' AS source, (row_number() OVER ())::INTEGER AS position, concat_ws(chr(9), *COLUMNS(*)) AS line
FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM (FROM genome_scores ORDER BY ALL NULLS FIRST LIMIT 5))
UNION ALL
SELECT 'genome_tags' AS source, (row_number() OVER ())::INTEGER AS position, concat_ws(chr(9), *COLUMNS(*)) AS line
FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM (FROM genome_tags ORDER BY ALL NULLS FIRST LIMIT 5))
