-- uses: clean_reviews, entries
SELECT row_number() OVER (ORDER BY min(row_no)) AS id, app_id AS steam_id, coalesce(e.name, 'Unknown') AS name
FROM clean_reviews LEFT JOIN entries e USING (app_id)
GROUP BY app_id, e.name
