-- One run that sees every fiscal year.
SELECT DATE '2025-04-01' AS computed_on, 99999 AS through_year
