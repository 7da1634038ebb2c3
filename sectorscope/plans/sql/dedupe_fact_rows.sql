SELECT * REPLACE (revenue::DOUBLE AS revenue, tax_turnover::DOUBLE AS tax_turnover)
FROM (
    SELECT report_id, activity_code, revenue, r.registry_code, r.report_year, period_end, tax_turnover,
           count(*) - 1 AS copies_deleted
    FROM revenue_lines
    JOIN annual_reports r USING (report_id)
    LEFT JOIN yearly_tax USING (registry_code, report_year)
    GROUP BY ALL
)
