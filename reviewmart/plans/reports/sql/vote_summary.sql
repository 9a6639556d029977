-- uses: clean_reviews
WITH counts AS (
    SELECT count(*) AS total,
           sum((votes_helpful > 0)::INT)::BIGINT AS helpful,
           sum((votes_funny > 0)::INT)::BIGINT AS funny,
           sum((least(votes_helpful, votes_funny) > 0)::INT)::BIGINT AS helpful_and_funny
    FROM clean_reviews
)
SELECT total AS total_reviews,
       helpful AS reviews_with_helpful_votes,
       ((20000 * helpful + total) // (2 * total)) / 100 AS percentage_helpful_reviews,
       funny AS reviews_with_funny_votes,
       ((20000 * funny + total) // (2 * total)) / 100 AS percentage_funny_reviews,
       helpful_and_funny AS reviews_with_both_votes,
       ((20000 * helpful_and_funny + total) // (2 * total)) / 100 AS percentage_both_votes
FROM counts
