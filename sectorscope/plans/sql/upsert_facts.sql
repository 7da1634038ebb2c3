WITH moments (moment, until) AS (VALUES ('before', TIMESTAMP '2024-01-01'), ('after', TIMESTAMP 'infinity')),
lines AS (
    SELECT DISTINCT ON (moment, report_id, activity_code) moment, report_id, activity_code, revenue
    FROM revenue_lines JOIN moments ON loaded_at < until
    WHERE activity_code IS NOT NULL
    ORDER BY loaded_at DESC, revenue DESC
),
reports AS (
    SELECT DISTINCT ON (moment, report_id) moment, report_id, registry_code, report_year, period_end
    FROM annual_reports JOIN moments ON loaded_at < until
    ORDER BY loaded_at DESC, registry_code DESC, report_year DESC, period_end DESC
),
states AS (
    SELECT moment, report_id, activity_code, revenue, r.registry_code, r.report_year, period_end,
           CASE moment WHEN 'before' THEN early_tax_turnover ELSE tax_turnover END AS tax_turnover
    FROM lines JOIN reports r USING (moment, report_id) LEFT JOIN yearly_tax USING (registry_code, report_year)
)
SELECT a.* EXCLUDE (moment) REPLACE (a.revenue::DOUBLE AS revenue, a.tax_turnover::DOUBLE AS tax_turnover),
       CASE WHEN b.moment IS NULL THEN 'inserted'
            WHEN (a.revenue, a.registry_code, a.report_year, a.period_end, a.tax_turnover) IS DISTINCT FROM
                 (b.revenue, b.registry_code, b.report_year, b.period_end, b.tax_turnover) THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM states a
LEFT JOIN states b ON b.moment = 'before' AND b.report_id = a.report_id AND b.activity_code = a.activity_code
WHERE a.moment = 'after'
