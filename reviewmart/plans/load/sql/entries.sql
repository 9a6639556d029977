-- uses: clean_catalog
SELECT appid AS app_id, name, developers, categories, genres
FROM clean_catalog
QUALIFY row_number() OVER (PARTITION BY appid ORDER BY row_no) = 1
