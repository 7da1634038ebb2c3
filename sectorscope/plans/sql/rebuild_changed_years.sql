WITH touched AS (
    SELECT tax_year AS touched_year FROM tax_quarters WHERE loaded_at >= TIMESTAMP '2025-01-01'
    UNION
    SELECT report_year
    FROM annual_reports r LEFT JOIN revenue_lines l USING (report_id)
    WHERE r.loaded_at >= TIMESTAMP '2025-01-01' OR l.loaded_at >= TIMESTAMP '2025-01-01'
)
SELECT report_year, activity_code,
       EXISTS (FROM touched WHERE touched_year IS NOT DISTINCT FROM report_year) AS rebuilt,
       count(*) AS fact_rows, sum(revenue)::DOUBLE AS total_revenue, sum(tax_turnover)::DOUBLE AS total_tax_turnover
FROM taxed_facts
GROUP BY report_year, activity_code
