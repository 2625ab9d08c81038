SELECT symbol, dimension, is_pro, replace(wording, '#', round(score)::INT::VARCHAR) AS text,
    round(if(is_pro, score, 100 - score) * 0.01, 3)::DOUBLE AS confidence, 'ML' AS source
FROM dimension_scores JOIN (VALUES
    ('leverage', true, 80, 'Company is almost debt free.'),
    ('growth', true, 70, 'Consistent revenue and profit growth (score #/100)'),
    ('cashflow', true, 70, 'Strong cash conversion — OCF exceeds reported profits'),
    ('dividend', true, 65, 'Company has been maintaining a healthy dividend payout'),
    ('leverage', false, 35, 'Stock carries high debt — leverage levels require monitoring'),
    ('cashflow', false, 35,
        'Earnings quality concern — reported profits exceed actual cash generation'),
    ('growth', false, 30, 'Below-average sales growth over past five years')
) AS rules(dimension, is_pro, bound, wording) USING (dimension)
WHERE is_pro = (score >= bound)
