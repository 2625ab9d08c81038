WITH moments AS (
    SELECT count(*) AS n, median(growth_pct) AS median,
        if(count(*) >= 8 AND min(growth_pct) < max(growth_pct), count(*)::DOUBLE, NULL) AS m,
        if(m IS NULL, NULL, avg(d ** 3) / avg(d ** 2) ** 1.5) AS skewness,
        if(m IS NULL, NULL, avg(d ** 4) / avg(d ** 2) ** 2) AS b2
    FROM (SELECT *, growth_pct - avg(growth_pct) OVER () AS d FROM plausible_growth)
), steps AS (
    SELECT *, skewness * sqrt((m + 1) * (m + 3) / (6 * (m - 2))) AS y,
        sqrt(2 * (3 * (m * m + 27 * m - 70) * (m + 1) * (m + 3)
            / ((m - 2) * (m + 5) * (m + 7) * (m + 9)) - 1)) - 1 AS w2,
        y / sqrt(2 / (w2 - 1)) AS u,
        ln(u + sqrt(u * u + 1)) / sqrt(ln(sqrt(w2))) AS z1,
        (b2 - 3 * (m - 1) / (m + 1))
            / sqrt(24 * m * (m - 2) * (m - 3) / ((m + 1) ** 2 * (m + 3) * (m + 5))) AS x,
        6 * (m * m - 5 * m + 2) / ((m + 7) * (m + 9))
            * sqrt(6 * (m + 3) * (m + 5) / (m * (m - 2) * (m - 3))) AS b,
        6 + 8 / b * (2 / b + sqrt(1 + 4 / b ** 2)) AS a,
        (1 - 2 / (9 * a) - cbrt((1 - 2 / a) / (1 + x * sqrt(2 / (a - 4))))) / sqrt(2 / (9 * a))
            AS z2
    FROM moments
)
SELECT n, median, skewness, b2 - 3 AS excess_kurtosis, z1 ** 2 + z2 ** 2 AS k2,
    if(exp(-k2 / 2) < 1e-300, 0, exp(-k2 / 2)) AS p_value, p_value >= 0.05 AS is_normal
FROM steps
