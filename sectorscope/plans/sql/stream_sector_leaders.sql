WITH lines AS (
    SELECT DISTINCT ON (report_id, activity_code) report_id, activity_code, revenue AS amount
    FROM revenue_lines
    WHERE activity_code IS NOT NULL AND revenue IS NOT NULL
    ORDER BY loaded_at DESC, revenue DESC
)
SELECT activity_code, report_year, (row_number() OVER largest_first)::INT AS rank_no, registry_code,
       sum(amount)::DOUBLE AS revenue
FROM lines JOIN (SELECT DISTINCT report_id, registry_code, report_year FROM annual_reports) USING (report_id)
WHERE registry_code IS NOT NULL AND report_year IS NOT NULL
GROUP BY activity_code, report_year, registry_code
WINDOW largest_first AS (PARTITION BY activity_code, report_year ORDER BY sum(amount) DESC, registry_code)
QUALIFY rank_no <= 10
