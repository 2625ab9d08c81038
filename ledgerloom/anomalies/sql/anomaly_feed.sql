SELECT (row_number() OVER (ORDER BY fiscal_year DESC, symbol, year_label))::INT AS position, *
FROM zscore_anomalies WHERE metric = 'net_profit' QUALIFY position <= 200
