-- Every listed company under its sector and under "(all)".
SELECT symbol, unnest([sector, '(all)']) AS sector, roe_percentage FROM load_dim_company
