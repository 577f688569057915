-- uses: check_blank_keys, check_duplicate_keys, check_row_counts
SELECT *, observed = expected AS passed
FROM (
    SELECT if(table_name = 'movie', 1, 3) AS check_no, table_name || '_null_key' AS check_name,
           null_keys + empty_keys AS observed, 0::BIGINT AS expected
    FROM check_blank_keys
    UNION ALL
    SELECT if(table_name = 'movie', 2, 4), table_name || '_unique_key', repeated_keys, 0 FROM check_duplicate_keys
    UNION ALL
    SELECT if(table_name = 'movie', 5, 6), table_name || '_count', row_count, source_rows FROM check_row_counts
)
