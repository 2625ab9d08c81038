WITH fitted AS (
    SELECT workbook_id, row_no, table_name,
        [if(cells[i + 1] IN ('', 'NULL', 'Null', 'null', 'nan'), NULL, cells[i + 1])
         FOR i IN range(width)] AS kept
    FROM sheet_rows AS body JOIN export_layouts ON sheet = table_name
    WHERE row_no >= 2 AND NOT EXISTS (
        SELECT 1 FROM sheet_rows AS head
        WHERE head.workbook_id = body.workbook_id AND head.row_no = 1
            AND head.cells IS NOT DISTINCT FROM body.cells
    )
)
SELECT workbook_id, row_no, table_name,
    if(table_name = 'companies', kept[:2] || [trim(kept[3], E' \t\r\n')] || kept[4:], kept) AS cells
FROM fitted
WHERE list_count(kept) > 0 AND (table_name != 'companies' OR kept[1] IS NOT NULL)
