-- uses: csv_loadable_rows
SELECT row_no,
       cell['app_id']::BIGINT AS app_id,
       cell['language'] AS language,
       cell['review_text'] AS review_text,
       cell['timestamp_created']::BIGINT AS timestamp_created,
       cell['timestamp_updated']::BIGINT AS timestamp_updated,
       cell['recommended']::BOOLEAN AS recommended,
       cell['votes_helpful']::BIGINT AS votes_helpful,
       cell['votes_funny']::BIGINT AS votes_funny,
       cell['weighted_vote_score']::DOUBLE AS weighted_vote_score,
       cell['comment_count']::BIGINT AS comment_count,
       cell['steam_purchase']::BOOLEAN AS steam_purchase,
       cell['received_for_free']::BOOLEAN AS received_for_free,
       cell['written_during_early_access']::BOOLEAN AS written_during_early_access,
       cell['author_steamid']::BIGINT AS author_steamid,
       cell['author_num_games_owned']::BIGINT AS author_num_games_owned,
       cell['author_num_reviews']::BIGINT AS author_num_reviews,
       cell['author_playtime_forever']::DOUBLE AS author_playtime_forever,
       cell['author_playtime_last_two_weeks']::DOUBLE AS author_playtime_last_two_weeks,
       cell['author_playtime_at_review']::DOUBLE AS author_playtime_at_review,
       cell['author_last_played']::DOUBLE AS author_last_played
FROM csv_loadable_rows
WHERE source = 'review_csv'
