WITH known AS (
    SELECT activity_code, report_year, revenue, min(greatest(l.loaded_at, r.loaded_at))::DATE AS load_date
    FROM revenue_lines l JOIN annual_reports r USING (report_id)
    WHERE activity_code IS NOT NULL AND report_year IS NOT NULL AND revenue IS NOT NULL
    GROUP BY report_id, activity_code, revenue, registry_code, report_year, period_end
)
SELECT activity_code, report_year, load_date, count(*) AS new_facts,
       (sum(sum(revenue)) OVER (market ORDER BY load_date))::DOUBLE AS revenue_to_date,
       revenue_to_date / nullif(sum(sum(revenue)) OVER market, 0) AS share_of_final
FROM known
GROUP BY activity_code, report_year, load_date
WINDOW market AS (PARTITION BY activity_code, report_year)
