-- uses: ingest_catalog_csv
SELECT * FROM ingest_catalog_csv
