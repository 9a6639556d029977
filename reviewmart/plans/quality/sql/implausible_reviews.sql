-- uses: unrepeated_reviews
WITH tested AS (
    SELECT row_no, app_id,
           author_playtime_forever = 0 AS no_playtime,
           author_playtime_forever < 0 OR author_playtime_last_two_weeks < 0 OR author_playtime_at_review < 0
               AS negative_playtime,
           author_playtime_at_review > author_playtime_forever AS at_review_over_total,
           author_playtime_last_two_weeks > author_playtime_forever AS recent_over_total,
           timestamp_updated < timestamp_created AS edited_before_created
    FROM unrepeated_reviews
)
SELECT row_no, rule, app_id
FROM tested UNPIVOT (broken FOR rule IN (COLUMNS(* EXCLUDE (row_no, app_id))))
WHERE broken
