-- uses: csv_cells
SELECT source, row_no, map_from_entries(list((column_name, value))) AS cell
FROM csv_cells
GROUP BY source, row_no
HAVING bool_and(fits)
