-- uses: clean_feed
SELECT * EXCLUDE (received_at) FROM clean_feed
