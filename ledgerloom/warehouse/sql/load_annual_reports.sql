SELECT company_id AS symbol, id AS source_id,
    if(year IN ('', 'NULL', 'Null', 'null', 'nan'), NULL, trim(year, E' \t\r\n')) AS year,
    if(annual_report_url IN ('', 'NULL', 'Null', 'null', 'nan'), NULL, annual_report_url)
        AS annual_report_url
FROM annual_reports SEMI JOIN listed_companies ON company_id = symbol
