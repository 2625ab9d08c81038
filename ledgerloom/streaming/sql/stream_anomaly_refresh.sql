SELECT symbol, year_label, metric, source_id, z_score, direction
FROM unusual_periods SEMI JOIN listed_companies USING (symbol) WHERE metric != 'borrowings'
