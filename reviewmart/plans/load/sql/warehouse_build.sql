-- uses: fact_review, fact_playtime
SELECT 'fact_review' AS table_name, count(*) AS row_count FROM fact_review
UNION ALL SELECT 'fact_playtime', count(*) FROM fact_playtime
UNION ALL SELECT 'dim_language', count(*) FROM dim_language
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'dim_game', count(*) FROM dim_game
UNION ALL SELECT 'dim_author', count(*) FROM dim_author
UNION ALL SELECT 'dim_developer', count(*) FROM dim_developer
UNION ALL SELECT 'dim_category', count(*) FROM dim_category
UNION ALL SELECT 'dim_genre', count(*) FROM dim_genre
UNION ALL SELECT 'dim_acquisition', count(*) FROM dim_acquisition
