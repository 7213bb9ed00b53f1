-- Rows per batch hour and raw table.
-- uses: all_raw_rows
SELECT file_key_date, table_name, count(*) AS cnt FROM all_raw_rows GROUP BY ALL ORDER BY ALL
