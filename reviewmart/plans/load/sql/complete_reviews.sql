-- NaN is tested as text: DuckDB skips isnan() on the word of Parquet statistics, which leave NaN out.
SELECT *
FROM game_reviews
WHERE COLUMNS(*) IS NOT NULL
  AND COLUMNS('weighted_vote_score|author_playtime_.*|author_last_played')::TEXT NOT LIKE '%nan'
