-- The profit and loss rows that each run sees.
SELECT * FROM dated_profit_loss SEMI JOIN listed_companies USING (symbol)
JOIN scoring_runs ON fiscal_year <= through_year
