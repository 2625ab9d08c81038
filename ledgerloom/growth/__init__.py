"""Growth analytics: CAGR, return on equity, stock returns, trends and forecasts."""
