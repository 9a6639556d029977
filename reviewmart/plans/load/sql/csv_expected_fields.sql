SELECT 'review_csv' AS source, column_name, column_type FROM (DESCRIBE main.game_reviews) WHERE column_name <> 'row_no'
UNION ALL
SELECT 'catalog_csv', column_name, column_type FROM (DESCRIBE main.game_catalog) WHERE column_name <> 'row_no'
