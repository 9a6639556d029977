-- uses: csv_cells
SELECT source, file_no, byte_offset,
       CASE WHEN n.row_no IS NULL THEN 'header'
            WHEN len(n.fields) <> len(n.column_names) THEN 'field_count'
            WHEN bad_column IS NOT NULL THEN 'bad_value' END AS reason,
       bad_column, r.raw_text
FROM csv_split_records r
LEFT JOIN csv_numbered_records n USING (source, file_no, byte_offset)
LEFT JOIN (
    SELECT source, row_no, arg_min(column_name, place) AS bad_column FROM csv_cells WHERE NOT fits GROUP BY ALL
) USING (source, row_no)
WHERE NOT r.is_header AND reason IS NOT NULL
