SELECT movieid, (generate_subscripts(items, 1) - 1)::INTEGER AS item_no, unnest(items) AS genre
FROM (SELECT movieid, string_split(genres, '|') AS items FROM site_movies)
