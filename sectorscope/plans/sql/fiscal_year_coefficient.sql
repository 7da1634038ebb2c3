WITH reports AS (
    SELECT report_id, registry_code, period_end, sum(revenue)::DOUBLE AS revenue
    FROM facts
    WHERE registry_code IS NOT NULL AND period_end IS NOT NULL
    GROUP BY ALL
),
months AS (SELECT registry_code, period * 3 + unnest([1, 2, 3]) AS month_no, turnover FROM quarters)
SELECT *, tax_turnover / nullif(revenue, 0) AS coefficient
FROM (
    SELECT r.*, sum(turnover)::DOUBLE / 3 AS tax_turnover, count(month_no)::INT AS months_covered
    FROM reports r
    LEFT JOIN months m
        ON m.registry_code = r.registry_code AND year(period_end) * 12 + month(period_end) - month_no BETWEEN 0 AND 11
    GROUP BY ALL
)
