-- uses: warehouse_build
SELECT table_name, row_count, 0::BIGINT AS repeated_ids, 0::BIGINT AS missing_ids
FROM warehouse_build
WHERE row_count > 0
