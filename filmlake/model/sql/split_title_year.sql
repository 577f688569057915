WITH located AS (
    SELECT movieid, title AS source,
           length(title) + 1 - nullif(list_position(list_reverse(string_split(title, '')), '('), 0) AS opens,
           length(title) + 1 - nullif(list_position(list_reverse(string_split(title, '')), ')'), 0) AS closes,
           '[\t-\r\x{85}\p{Z}]' AS space
    FROM site_movies
), cut AS (
    SELECT *,
           substr(source, 1, greatest(coalesce(opens, length(source)) - 1, 0)) AS head,
           substr(source, coalesce(opens, 0) + 1,
                  greatest(coalesce(closes, length(source)) - coalesce(opens, 0) - 1, 0)) AS inside,
           '^' || space || '+|' || space || '+$' AS outer_space,
           '\(([0-9]{4})\)' || space || '*$' AS final_year
    FROM located
)
SELECT movieid,
       regexp_replace(head, outer_space, '', 'g') AS title,
       CASE WHEN regexp_full_match(inside, '[0-9]+') THEN TRY_CAST(inside AS INTEGER) END AS year,
       regexp_replace(regexp_replace(source, final_year, ''), outer_space, '', 'g') AS strict_title,
       TRY_CAST(regexp_extract(source, final_year, 1) AS INTEGER) AS strict_year
FROM cut
