SELECT symbol, period, years,
    CASE WHEN s0 > 0 AND (s1 > 0 OR s1 = 0 AND period != 'TTM')
        THEN round((100 * (pow(s1 / s0, 1 / years) - 1))::DECIMAL(38, 10), 2)::DOUBLE
    END AS sales_cagr_pct,
    CASE WHEN p0 > 0 AND p1 > 0
        THEN round((100 * (pow(p1 / p0, 1 / years) - 1))::DECIMAL(38, 10), 2)::DOUBLE
    END AS profit_cagr_pct
FROM growth_windows
