WITH estimates AS (
    SELECT registry_code, tax_turnover / coefficient AS estimate
    FROM yearly_tax JOIN base_coefficients USING (registry_code)
    WHERE report_year = 2024
)
SELECT activity_code, sum(revenue)::DOUBLE AS revenue_2023, count(estimate) AS covered_companies,
       sum(coalesce(estimate * revenue / total, revenue)) AS estimated_2024
FROM (SELECT *, sum(revenue) OVER (PARTITION BY registry_code) AS total FROM stakes WHERE report_year = 2023)
LEFT JOIN estimates USING (registry_code)
GROUP BY ALL
