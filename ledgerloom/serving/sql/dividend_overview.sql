WITH payouts AS (
    SELECT symbol, dividend_payout::DOUBLE AS payout
    FROM reporting_symbols SEMI JOIN listed_companies USING (symbol)
    LEFT JOIN (SELECT * FROM current_profit_loss WHERE pos = n) USING (symbol)
), ranges(place, low, high) AS (
    VALUES (1, 0, 20), (2, 20, 40), (3, 40, 60), (4, 60, 80), (5, 80, 101)
), panels(panel, place, symbol, amount) AS (
    SELECT 'headline', unnest([1, 2, 3, 4]), NULL, unnest([
        count(*) FILTER (payout > 0), coalesce(avg(payout), 0), count(*) FILTER (payout > 60),
        count(*) FILTER (payout = 0 OR payout IS NULL)
    ])
    FROM payouts
    UNION ALL SELECT 'bins', place, NULL, count(symbol)
    FROM ranges LEFT JOIN payouts ON payout >= low AND payout < high GROUP BY place
    UNION ALL SELECT 'top_payers', row_number() OVER (ORDER BY -payout, symbol) AS r, symbol, payout
    FROM payouts WHERE payout IS NOT NULL QUALIFY r <= 20
)
SELECT panel, place::INT AS position, symbol, amount FROM panels
