SELECT *
FROM review_feed
WHERE COLUMNS(*) IS NOT NULL
  AND COLUMNS('weighted_vote_score|author_playtime_.*|author_last_played')::TEXT NOT LIKE '%nan'
