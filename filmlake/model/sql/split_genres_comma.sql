SELECT tconst, (generate_subscripts(items, 1) - 1)::INTEGER AS item_no, unnest(items) AS genre
FROM (SELECT tconst, string_split(genres, ',') AS items FROM title_basics)
