-- uses: name_table
SELECT name_id, nullif(name, '\N') AS name,
       TRY_CAST(regexp_extract(birth_year, '^[0-9]{1,9}$') AS INTEGER) AS birth_year,
       TRY_CAST(regexp_extract(death_year, '^[0-9]{1,9}$') AS INTEGER) AS death_year
FROM name_table
