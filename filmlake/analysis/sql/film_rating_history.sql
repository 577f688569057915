-- uses: valid_ratings
SELECT movieid, month_start, count(*) AS ratings, avg(rating) AS mean_rating,
       (sum(count(*)) OVER so_far)::BIGINT AS total_ratings,
       sum(sum(rating)) OVER so_far / sum(count(*)) OVER so_far AS running_mean
FROM (SELECT *, date_trunc('month', day)::DATE AS month_start FROM valid_ratings)
GROUP BY movieid, month_start
WINDOW so_far AS (PARTITION BY movieid ORDER BY month_start)
