SELECT entry AS row_id, c[1] AS symbol, c[2] AS company_logo, c[3] AS company_name,
    c[4] AS chart_link, c[5] AS about_company, c[6] AS website, c[7] AS nse_profile,
    c[8] AS bse_profile, c[9] AS face_value, c[10] AS book_value, c[11] AS roce_percentage,
    c[12] AS roe_percentage
FROM extracted_records WHERE table_name = 'companies'
