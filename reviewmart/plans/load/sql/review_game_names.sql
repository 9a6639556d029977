-- uses: clean_reviews, entries
SELECT row_no, app_id, coalesce(name, 'Unknown') AS name FROM clean_reviews LEFT JOIN entries USING (app_id)
