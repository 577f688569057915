-- uses: genre_ratings
SELECT * FROM genre_ratings ORDER BY avg_rating DESC NULLS LAST, genre LIMIT 20
