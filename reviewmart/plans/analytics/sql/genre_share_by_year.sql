-- uses: clean_reviews, game_subgenres
WITH tagged AS (
    SELECT row_no, year(timestamp_created)::INT AS year, subgenre FROM clean_reviews JOIN game_subgenres USING (app_id)
), totals AS (
    SELECT year, subgenre, count(*) AS reviews FROM tagged GROUP BY ALL
)
SELECT year, subgenre, reviews,
       reviews / (SELECT count(DISTINCT row_no) FROM tagged WHERE year = t.year) AS share,
       (1 + (SELECT count(*) FROM totals WHERE year = t.year AND reviews > t.reviews))::INT AS year_rank,
       reviews / (SELECT reviews FROM totals WHERE year = t.year - 1 AND subgenre = t.subgenre) AS growth
FROM totals t
