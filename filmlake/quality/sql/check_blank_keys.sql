-- uses: checked_keys
SELECT table_name, sum(copies)::BIGINT AS row_count,
       sum(if(id IS NULL, copies, 0))::BIGINT AS null_keys, sum(if(id = '', copies, 0))::BIGINT AS empty_keys
FROM checked_keys
GROUP BY table_name
