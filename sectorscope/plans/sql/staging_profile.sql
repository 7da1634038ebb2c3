WITH cells AS (
    SELECT 'tax_quarters' AS table_name, unnest(range(1, 7)) AS column_no,
           unnest(['registry_code', 'company_name', 'turnover', 'county', 'tax_year', 'tax_quarter']) AS column_name,
           unnest([registry_code, company_name, turnover::TEXT, county, tax_year::TEXT, tax_quarter]) AS cell
    FROM tax_quarters
    UNION ALL
    SELECT 'revenue_lines', unnest(range(1, 5)), unnest(['report_id', 'activity_code', 'revenue', 'main_activity']),
           unnest([report_id, activity_code, revenue::TEXT, main_activity])
    FROM revenue_lines
    UNION ALL
    SELECT 'annual_reports', unnest(range(1, 5)), unnest(['report_id', 'registry_code', 'report_year', 'period_end']),
           unnest([report_id, registry_code, report_year::TEXT, period_end::TEXT])
    FROM annual_reports
)
SELECT table_name, column_name, column_no::INT AS column_no,
       CASE WHEN column_name IN ('turnover', 'revenue') THEN 'decimal(18,2)'
            WHEN column_name IN ('tax_year', 'report_year') THEN 'int'
            WHEN column_name = 'period_end' THEN 'date'
            ELSE 'string' END AS data_type,
       count(*) AS row_count, count(*) - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count
FROM cells
GROUP BY ALL
