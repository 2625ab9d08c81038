SELECT * FROM seller_figures SEMI JOIN listed_companies USING (symbol)
