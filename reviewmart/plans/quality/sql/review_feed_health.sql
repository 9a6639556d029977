-- uses: clean_feed
SELECT received_at::DATE AS day,
       count(*) FILTER (stage = 'raw') AS delivered,
       delivered - count(*) FILTER (stage = 'complete') AS incomplete,
       count(*) FILTER (stage = 'complete') - count(delay) AS repeated,
       count(delay) AS fresh,
       count(*) FILTER (delay > 86400) AS over_a_day_late,
       ceil(max(delay))::BIGINT AS longest_delay_seconds
FROM (
    SELECT 'raw' AS stage, received_at, NULL AS delay FROM review_feed
    UNION ALL
    SELECT 'complete', received_at, NULL FROM complete_feed
    UNION ALL
    SELECT 'clean', received_at, (epoch_us(received_at) - timestamp_created * 1000000) / 1e6 FROM clean_feed
)
GROUP BY day
