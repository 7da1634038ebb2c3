WITH sightings AS (
    SELECT registry_code, report_year AS data_year, report_id, false AS is_tax FROM annual_reports
    UNION ALL
    SELECT registry_code, tax_year, NULL, true FROM tax_quarters
)
SELECT registry_code, data_year,
       CASE WHEN bool_and(is_tax) THEN 'tax_only' WHEN bool_or(is_tax) THEN 'both' ELSE 'register_only' END AS coverage,
       count(DISTINCT report_id) AS report_count,
       count(DISTINCT report_id) FILTER (NOT EXISTS (FROM revenue_lines l WHERE l.report_id = s.report_id))
           AS reports_without_lines,
       count(*) FILTER (is_tax) AS tax_rows
FROM sightings s
WHERE registry_code IS NOT NULL AND data_year IS NOT NULL
GROUP BY registry_code, data_year
