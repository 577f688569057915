SELECT tconst, titletype, TRY_CAST(regexp_extract(startyear, '^[0-9]{4}$') AS INTEGER) AS year,
       regexp_replace(regexp_replace(lower(split_part(trim(primarytitle, ' '), ' (', 1)), '^(the|a) ', ''),
                      ', (the|a)$', '') AS form
FROM title_basics
