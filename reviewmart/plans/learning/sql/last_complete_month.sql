-- uses: clean_reviews
WITH written AS (
    SELECT timestamp_created::DATE AS day, row_number() OVER (ORDER BY day DESC) AS from_end, count(*) OVER () AS total
    FROM clean_reviews
), trusted AS (
    SELECT day AS trusted_day FROM written WHERE from_end = least(total // 100 + 2, total)
), pace AS (
    SELECT trusted_day, (5 * 90 // count(*))::INTEGER AS pause
    FROM written, trusted
    WHERE trusted_day - day BETWEEN 0 AND 89
    GROUP BY trusted_day
), ending AS (
    SELECT min(day + pause + 1) AS after_pause
    FROM (SELECT day, lead(day) OVER (ORDER BY day) AS next_day FROM written), pace
    WHERE day >= trusted_day AND (next_day IS NULL OR next_day > day + pause + 1)
)
SELECT year(after_pause) * 12 + month(after_pause) - 1 AS month_no FROM ending
