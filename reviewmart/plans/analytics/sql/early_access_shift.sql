-- uses: clean_reviews
WITH phases AS (
    SELECT app_id, written_during_early_access AS is_early, count(*) AS reviews,
           avg(recommended::INT) AS share, avg(author_playtime_at_review) AS playtime
    FROM clean_reviews
    GROUP BY ALL
)
SELECT app_id, e.reviews AS early_reviews, r.reviews AS released_reviews, e.share AS early_share,
       r.share AS released_share, e.playtime AS early_playtime, r.playtime AS released_playtime
FROM phases e JOIN phases r USING (app_id)
WHERE e.is_early AND NOT r.is_early
