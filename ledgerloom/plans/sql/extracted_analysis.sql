SELECT entry AS id, c[2] AS company_id, c[3] AS compounded_sales_growth,
    c[4] AS compounded_profit_growth, c[5] AS stock_price_cagr, c[6] AS roe
FROM extracted_records WHERE table_name = 'analysis'
