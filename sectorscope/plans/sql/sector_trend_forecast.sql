WITH totals AS (
    SELECT activity_code, report_year - 2023 AS x, sum(revenue) AS total
    FROM facts
    WHERE activity_code IS NOT NULL AND report_year BETWEEN 2019 AND 2023
    GROUP BY ALL
    HAVING total > 0
),
fits AS (
    SELECT activity_code, count(*)::INT AS years_used,
           regr_slope(ln(total), x) AS slope, regr_intercept(ln(total), x) AS intercept
    FROM totals
    GROUP BY ALL
    HAVING years_used >= 3
)
SELECT activity_code, forecast_year, years_used, exp(slope) AS yearly_factor,
       exp(intercept + slope * (forecast_year - 2023)) AS forecast_revenue
FROM (SELECT *, unnest([2024, 2025, 2026]) AS forecast_year FROM fits)
