SELECT symbol, company_name, sector,
    round(b.debt_to_equity::DECIMAL(18, 12), 2)::DOUBLE AS debt_to_equity,
    round(overall_score::DECIMAL(18, 2), 1)::DOUBLE AS health_score, health_label
FROM scored_companies JOIN current_balance_sheet AS b USING (symbol)
WHERE pos = n AND b.debt_to_equity > 0 AND b.debt_to_equity < 20
