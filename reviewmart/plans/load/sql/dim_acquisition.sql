-- uses: clean_reviews, entries
SELECT row_number() OVER (ORDER BY min(row_no)) AS id,
       steam_purchase, received_for_free, written_during_early_access AS early_access
FROM clean_reviews JOIN entries USING (app_id)
GROUP BY steam_purchase, received_for_free, written_during_early_access
