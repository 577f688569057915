-- uses: usertag_table
SELECT imdb_id, tag,
       to_timestamp(TRY_CAST(regexp_extract("timestamp", '^[0-9]{1,10}$') AS BIGINT)) AS "timestamp"
FROM usertag_table
