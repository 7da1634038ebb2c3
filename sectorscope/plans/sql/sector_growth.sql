WITH totals AS (
    SELECT activity_code, report_year, sum(revenue)::DOUBLE AS total,
           min(report_year) OVER (PARTITION BY activity_code) AS first_year
    FROM stakes
    GROUP BY activity_code, report_year
),
stayers AS (
    SELECT activity_code, a.report_year, sum(a.revenue)::DOUBLE / sum(b.revenue)::DOUBLE AS factor
    FROM stakes a JOIN stakes b USING (activity_code, registry_code)
    WHERE b.report_year = a.report_year - 1
    GROUP BY ALL
)
SELECT t.activity_code, t.report_year, t.total AS total_revenue, t.total / p.total AS growth_factor,
       s.factor AS like_for_like_factor,
       pow(t.total / f.total, 1 / nullif(t.report_year - t.first_year, 0)) AS compound_factor
FROM totals t
JOIN totals f ON f.activity_code = t.activity_code AND f.report_year = t.first_year
LEFT JOIN totals p ON p.activity_code = t.activity_code AND p.report_year = t.report_year - 1
LEFT JOIN stayers s ON s.activity_code = t.activity_code AND s.report_year = t.report_year
