SELECT symbol, company_name, coalesce(sector, 'Other') AS sector, company_logo, website,
    nse_profile, bse_profile, chart_link, about_company,
    COLUMNS('.*_value|.*_percentage')::DECIMAL(18, 2) AS "\0"
FROM listed_companies LEFT JOIN sector_map USING (symbol)
