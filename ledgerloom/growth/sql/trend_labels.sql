SELECT * EXCLUDE (r2), DATE '2025-04-01' AS computed_at
FROM recent_lines SEMI JOIN listed_companies USING (symbol)
