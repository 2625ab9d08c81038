-- The three-year growth that scoring relies on.
SELECT * FROM seller_figures WHERE period = '3Y'
