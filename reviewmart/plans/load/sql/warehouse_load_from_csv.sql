-- uses: ingest_reviews_csv as game_reviews, ingest_catalog_csv as game_catalog, joined_fact_keys
SELECT * FROM joined_fact_keys
