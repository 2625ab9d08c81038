WITH latest AS (
    SELECT arg_max(sales, pos) AS v FROM dated_profit_loss WHERE sales IS NOT NULL GROUP BY symbol
), extent AS (
    SELECT min(v) - if(min(v) = max(v), 0.5, 0) AS low,
        if(min(v) = max(v), 1, max(v) - min(v)) AS span
    FROM latest HAVING count(*) > 0
)
SELECT bin::INT AS bin, low + span * bin / 30 AS bin_start, low + span * (bin + 1) / 30 AS bin_end,
    count(v) AS companies
FROM (SELECT *, unnest(range(30))::TINYINT AS bin FROM extent)
LEFT JOIN latest ON 30 * (v - low) >= span * bin AND (30 * (v - low) < span * (bin + 1) OR bin = 29)
GROUP BY ALL
