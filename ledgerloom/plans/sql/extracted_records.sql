-- Spreadsheet records numbered in the order of delivery.
SELECT row_number() OVER (ORDER BY workbook_id, row_no) AS entry, table_name, cells AS c
FROM workbook_extract
