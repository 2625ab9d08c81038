SELECT symbol, sector, opm_percentage, debt_to_equity,
    median(opm_percentage) OVER () AS median_opm, median(debt_to_equity) OVER () AS median_de,
    opm_percentage > median_opm AS high_margin, debt_to_equity > median_de AS high_debt
FROM latest_snapshot LEFT JOIN load_dim_company USING (symbol)
WHERE opm_percentage IS NOT NULL AND debt_to_equity IS NOT NULL
