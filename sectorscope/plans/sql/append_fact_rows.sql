WITH pairs AS (
    SELECT report_id, activity_code, revenue::DOUBLE AS revenue, r.registry_code, r.report_year, period_end,
           tax_turnover AS whole, early_tax_turnover AS early, greatest(l.loaded_at, r.loaded_at) AS known_at
    FROM revenue_lines l
    JOIN annual_reports r USING (report_id)
    LEFT JOIN yearly_tax USING (registry_code, report_year)
)
SELECT 1 AS run_no, * EXCLUDE (whole, early, known_at), early::DOUBLE AS tax_turnover
FROM pairs WHERE known_at < TIMESTAMP '2024-01-01'
UNION ALL
SELECT 2, * EXCLUDE (whole, early, known_at), whole::DOUBLE FROM pairs
