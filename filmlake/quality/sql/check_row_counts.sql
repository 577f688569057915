-- uses: movie_table, name_table, filter_title_type
SELECT *, row_count = source_rows AS passed
FROM (
    SELECT 'movie' AS table_name, (SELECT count(*) FROM movie_table) AS row_count,
           (SELECT count(*) FROM filter_title_type) AS source_rows
    UNION ALL
    SELECT 'name', (SELECT count(*) FROM name_table), (SELECT count(*) FROM name_basics)
)
