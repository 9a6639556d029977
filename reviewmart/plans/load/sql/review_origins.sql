-- uses: csv_numbered_records
SELECT row_no, file_no, byte_offset FROM csv_numbered_records WHERE source = 'review_csv'
