-- One row per pro or con that isn't missing.
SELECT company_id AS symbol, id AS source_id, is_pro, trim(cell, E' \t\r\n') AS text
FROM (
    SELECT *, true AS is_pro, pros AS cell FROM prosandcons
    UNION ALL SELECT *, false, cons FROM prosandcons
)
WHERE cell NOT IN ('', 'NULL', 'Null', 'null', 'nan')
