-- uses: valid_ratings
WITH weeks AS (
    SELECT movieid, date_trunc('week', day)::DATE AS week_start, count(*) AS ratings, avg(rating) AS mean_rating
    FROM valid_ratings
    GROUP BY ALL
), compared AS (
    SELECT this.*, coalesce(previous.ratings, 0) AS previous_ratings
    FROM weeks AS this
    LEFT JOIN weeks AS previous ON previous.movieid = this.movieid AND previous.week_start = this.week_start - 7
)
SELECT week_start,
       (row_number() OVER (
           PARTITION BY week_start ORDER BY ratings - previous_ratings DESC, movieid
       ))::INTEGER AS position,
       movieid, title, ratings, previous_ratings, mean_rating
FROM compared LEFT JOIN site_movies USING (movieid)
WHERE ratings > previous_ratings
QUALIFY position <= 10
