-- uses: clean_reviews
-- Through text, rounding applies to the shortest decimal form of the double and not to its binary value.
SELECT language,
       round((count(*) FILTER (recommended) / count(*) * 100)::TEXT::DECIMAL(38, 30), 2)::DOUBLE
           AS positive_percentage,
       round((count(*) FILTER (NOT recommended) / count(*) * 100)::TEXT::DECIMAL(38, 30), 2)::DOUBLE
           AS negative_percentage
FROM clean_reviews
GROUP BY language
