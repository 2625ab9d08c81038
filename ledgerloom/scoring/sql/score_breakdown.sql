SELECT symbol, dimension, score::DOUBLE AS score, weight::DOUBLE AS weight,
    (score * weight)::DOUBLE AS contribution,
    CASE WHEN dimension != 'trend' THEN if(score >= 60, 'pro', 'con') END AS verdict,
    if(score >= 60, pro, con) AS remark
FROM dimension_scores LEFT JOIN (VALUES
    ('profitability', 'Margins are healthy', 'Margins are thin'),
    ('growth', 'Sales and profits grow briskly', 'Sales and profits grow slowly or not at all'),
    ('leverage', 'Debt is light for the equity', 'Debt is heavy for the equity'),
    ('cashflow', 'The business brings in ample cash', 'The business brings in little cash'),
    ('dividend', 'Dividends are regular and generous', 'Dividends are small or irregular')
) AS wordings(dimension, pro, con) USING (dimension)
