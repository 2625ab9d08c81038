"""Source data ingestion (Parquet, CSV, spreadsheets, SQL dumps) and storage of job outputs."""
