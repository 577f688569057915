-- uses: parsed_ratings
SELECT movieid, sum(stars) / count(stars) AS average_rating, count(*) AS ratings
FROM parsed_ratings
GROUP BY movieid
