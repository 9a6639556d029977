-- uses: csv_numbered_records
WITH cells AS (
    SELECT source, row_no, unnest(column_names) AS column_name, unnest(fields) AS field,
           generate_subscripts(fields, 1) AS place
    FROM csv_numbered_records
    WHERE len(fields) = len(column_names)
)
SELECT source, row_no, column_name, place,
       -- The spellings of a missing value.
       if(field IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
                    '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'), NULL, field) AS content,
       content IS NULL OR CASE column_type
           WHEN 'BIGINT' THEN regexp_full_match(content, '[+-]?\d+(\.0)?')
                              AND try_cast(split_part(content, '.', 1) AS BIGINT) IS NOT NULL
           WHEN 'DOUBLE' THEN regexp_full_match(content, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
           WHEN 'BOOLEAN' THEN lower(content) IN ('true', 'false')
           ELSE true END AS fits,
       if(column_type = 'BIGINT', regexp_replace(content, '\.0$', ''), content) AS value
FROM cells JOIN csv_expected_fields USING (source, column_name)
