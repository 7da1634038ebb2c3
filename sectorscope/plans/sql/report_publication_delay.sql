WITH firsts AS (
    SELECT DISTINCT ON (report_id) report_year, date_diff('day', period_end, loaded_at::DATE)::INT AS delay,
           date_diff('month', date_trunc('month', period_end), date_trunc('month', loaded_at)) AS months_later
    FROM annual_reports
    WHERE report_id IS NOT NULL AND report_year IS NOT NULL AND period_end IS NOT NULL
    ORDER BY loaded_at, period_end, report_year
)
SELECT report_year, count(*) AS reports, quantile_disc(delay, 0.5) AS median_days, quantile_disc(delay, 0.9) AS p90_days,
       max(delay) AS max_days, count(*) FILTER (months_later > 7) AS late_reports
FROM firsts
GROUP BY ALL
