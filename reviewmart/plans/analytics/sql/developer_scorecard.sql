-- uses: clean_reviews, developer_credits
SELECT developer, count(DISTINCT app_id) AS games, count(DISTINCT app_id) FILTER (is_lead) AS lead_games,
       count(*) AS reviews, count(DISTINCT steam_id) AS authors,
       avg(recommended::INT) AS recommended_share, avg(author_playtime_forever) AS avg_playtime
FROM clean_reviews JOIN developer_credits USING (app_id)
GROUP BY developer
