SELECT activity_code, outcome, count(*) AS line_count, sum(revenue)::DOUBLE AS revenue
FROM (
    SELECT *, CASE WHEN NOT EXISTS (FROM annual_reports r WHERE r.report_id = l.report_id) THEN 'no_report'
                   WHEN row_number() OVER (PARTITION BY report_id, activity_code, revenue) > 1 THEN 'repeat'
                   WHEN report_id IN (SELECT report_id FROM annual_reports JOIN companies USING (registry_code))
                       THEN 'counted'
                   ELSE 'no_company' END AS outcome
    FROM revenue_lines l
)
GROUP BY ALL
