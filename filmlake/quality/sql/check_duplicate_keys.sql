-- uses: checked_keys
SELECT table_name, sum(copies)::BIGINT AS row_count, count(id) AS distinct_keys,
       count(id) FILTER (copies > 1) AS repeated_keys
FROM checked_keys
GROUP BY table_name
