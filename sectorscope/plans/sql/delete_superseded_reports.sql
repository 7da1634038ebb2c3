WITH current_reports AS (
    SELECT DISTINCT ON (registry_code, report_year) registry_code, report_year, report_id AS current_id
    FROM (SELECT registry_code, report_year, report_id, min(loaded_at) AS first_loaded FROM annual_reports GROUP BY ALL)
    WHERE report_id IS NOT NULL
    ORDER BY first_loaded DESC, report_id DESC
),
marked AS (
    SELECT facts.*, coalesce(report_id = current_id, true) AS kept
    FROM facts LEFT JOIN current_reports USING (registry_code, report_year)
)
SELECT activity_code, report_year, count(*) FILTER (kept) AS kept_rows, count(*) FILTER (NOT kept) AS deleted_rows,
       coalesce(sum(revenue) FILTER (kept), 0)::DOUBLE AS kept_revenue,
       coalesce(sum(revenue) FILTER (NOT kept), 0)::DOUBLE AS deleted_revenue
FROM marked
GROUP BY ALL
