WITH keyed (table_name, key_1, key_2, key_3, has_null, rest) AS (
    SELECT 'annual_reports', report_id, NULL, NULL, report_id IS NULL, [registry_code, report_year::TEXT, period_end::TEXT]
    FROM annual_reports
    UNION ALL
    SELECT 'revenue_lines', report_id, activity_code, NULL, report_id || activity_code IS NULL,
           [revenue::TEXT, main_activity]
    FROM revenue_lines
    UNION ALL
    SELECT 'tax_quarters', registry_code, tax_year::TEXT, tax_quarter, registry_code IS NULL,
           [company_name, turnover::TEXT, county]
    FROM tax_quarters
)
SELECT table_name, key_1, key_2, key_3,
       CASE WHEN has_null THEN 'null_key' WHEN count(DISTINCT rest) > 1 THEN 'conflict' ELSE 'repeat' END AS problem,
       count(*) AS row_count, count(DISTINCT rest) AS variants
FROM keyed
GROUP BY table_name, key_1, key_2, key_3, has_null
HAVING has_null OR count(*) > 1
