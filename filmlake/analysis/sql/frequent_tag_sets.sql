-- Each frequent set is carried with the baskets that hold it, and grown by one later tag at a time.
WITH RECURSIVE items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY userid, movieid) AS basket, tag FROM site_tags WHERE tag IS NOT NULL
), holdings AS (
    SELECT [tag] AS tags, basket FROM items
    UNION ALL
    SELECT list_append(tags, tag), basket
    FROM holdings JOIN items USING (basket)
    WHERE tag > tags[-1]
    QUALIFY count(*) OVER (PARTITION BY tags, tag) * 5000 >= (SELECT greatest(max(basket), 3 * 5000) FROM items)
)
SELECT list_aggregate(tags, 'string_agg', '|') AS tag_set, len(tags)::INTEGER AS set_size, count(*) AS baskets,
       count(*) / (SELECT max(basket) FROM items) AS support
FROM holdings
WHERE len(tags) >= 2
GROUP BY tags
