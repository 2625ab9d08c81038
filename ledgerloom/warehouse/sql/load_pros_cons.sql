SELECT *, 'MANUAL' AS source FROM clean_remarks SEMI JOIN listed_companies USING (symbol)
