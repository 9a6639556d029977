-- uses: complete_feed
-- The export followed by the feed, whose rows are moved up by 2^70 so that they sort last.
SELECT row_no::HUGEINT AS row_no, * EXCLUDE (row_no) FROM main.game_reviews
UNION ALL
SELECT row_no + (1::HUGEINT << 70), * EXCLUDE (row_no, received_at) FROM complete_feed
