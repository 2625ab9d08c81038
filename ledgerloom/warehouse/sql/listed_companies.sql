-- The latest entry of each symbol in the company master.
WITH typed AS (
    SELECT symbol,
        if(COLUMNS('.*(company|link|website|profile).*') IN ('', 'NULL', 'Null', 'null', 'nan'),
            NULL, COLUMNS('.*(company|link|website|profile).*')) AS "\0",
        CASE WHEN regexp_full_match(
                COLUMNS('.*_value|.*_percentage'),
                '[ \t\r\n]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\r\n]*')
            THEN try_cast(trim(COLUMNS('.*_value|.*_percentage'), E' \t\r\n')
                AS DECIMAL(18, 2))::DECIMAL(30, 2)
        END AS "\0"
    FROM companies WHERE symbol NOT IN ('', 'NULL', 'Null', 'null', 'nan')
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY row_id DESC) = 1
)
SELECT * REPLACE (trim(company_name, E' \t\r\n') AS company_name) FROM typed
