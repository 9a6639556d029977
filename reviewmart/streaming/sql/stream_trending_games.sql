-- uses: clean_feed, entries
SELECT window_start, app_id, coalesce(e.name, 'Unknown') AS name, count(*) AS reviews,
       (rank() OVER (PARTITION BY window_start ORDER BY count(*) DESC))::INT AS place
FROM (SELECT app_id, received_at::DATE - unnest(range(7))::INT AS window_start FROM clean_feed)
LEFT JOIN entries e USING (app_id)
GROUP BY window_start, app_id, e.name
QUALIFY place <= 5
