-- uses: dashboard_extract
SELECT developer, avg(playtime_forever) AS average FROM dashboard_extract WHERE developer IS NOT NULL GROUP BY ALL
