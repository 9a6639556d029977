-- uses: clean_feed
SELECT app_id, make_timestamp(timestamp_created * 1000000)::DATE AS day, count(*) AS reviews,
       count(*) FILTER (NOT recommended) AS negative_reviews,
       count(*) FILTER (epoch_us(received_at) > (timestamp_created + 86400) * 1000000) AS late_reviews
FROM clean_feed
GROUP BY ALL
