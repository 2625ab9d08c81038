WITH records(table_name, source_id, names, cells) AS (
    SELECT 'companies', row_id, [UNPACK(alias(COLUMNS(* EXCLUDE (row_id))))],
        [trim(symbol, E' \t\r\n'), *COLUMNS(* EXCLUDE (row_id, symbol))]
    FROM companies
    UNION ALL SELECT 'profitandloss', id, [UNPACK(alias(COLUMNS(* EXCLUDE (received_at))))],
        [id::VARCHAR, *COLUMNS(* EXCLUDE (id, received_at))]
    FROM profitandloss
    UNION ALL SELECT 'balancesheet', id, [UNPACK(alias(COLUMNS(* EXCLUDE (received_at))))],
        [id::VARCHAR, *COLUMNS(* EXCLUDE (id, received_at))]
    FROM balancesheet
    UNION ALL SELECT 'cashflow', id, [UNPACK(alias(COLUMNS(* EXCLUDE (received_at))))],
        [id::VARCHAR, *COLUMNS(* EXCLUDE (id, received_at))]
    FROM cashflow
    UNION ALL SELECT 'analysis', id, [UNPACK(alias(COLUMNS(*)))],
        [id::VARCHAR, *COLUMNS(* EXCLUDE (id))]
    FROM analysis
    UNION ALL SELECT 'prosandcons', id, [UNPACK(alias(COLUMNS(*)))],
        [id::VARCHAR, *COLUMNS(* EXCLUDE (id))]
    FROM prosandcons
    UNION ALL SELECT 'annual_reports', id, [UNPACK(alias(COLUMNS(*)))],
        [id::VARCHAR, *COLUMNS(* EXCLUDE (id))]
    FROM annual_reports
)
SELECT table_name, source_id, printf('INSERT INTO `%s` (`%s`) VALUES (%s);',
    table_name, array_to_string(names, '`, `'),
    array_to_string([
        coalesce($$'$$ || regexp_replace(c, $$['\\]$$, '\0\0', 'g') || $$'$$, 'NULL') FOR c IN cells
    ], ', ')) AS statement
FROM records
