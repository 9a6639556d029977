-- uses: unrepeated_reviews
SELECT row_no, app_id, language, review_text,
       make_timestamp(r.timestamp_created * 1000000) AS timestamp_created,
       r.timestamp_updated <> r.timestamp_created AS updated,
       recommended, votes_helpful, votes_funny, comment_count,
       steam_purchase, received_for_free, written_during_early_access,
       author_steamid AS steam_id, author_num_games_owned, author_num_reviews,
       author_playtime_forever, author_playtime_last_two_weeks, author_playtime_at_review,
       make_timestamp(round(r.author_last_played * 1e6)::BIGINT) AS author_last_played,
       if(author_playtime_forever > 0, author_playtime_last_two_weeks / author_playtime_forever * 100, 0)
           AS playtime_percentage_change,
       if(author_playtime_forever > 0,
          (author_playtime_forever - author_playtime_at_review) / author_playtime_forever * 100, 0)
           AS percentage_played_after_review
FROM unrepeated_reviews r
