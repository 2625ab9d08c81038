-- Three-year growth after the computed figures have replaced the seller's.
SELECT * FROM growth_analysis_refresh WHERE period = '3Y'
