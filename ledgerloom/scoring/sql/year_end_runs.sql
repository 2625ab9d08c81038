-- A run at each of five fiscal year ends.
SELECT make_date(y, 3, 31) AS computed_on, y AS through_year FROM range(2020, 2025) AS years(y)
