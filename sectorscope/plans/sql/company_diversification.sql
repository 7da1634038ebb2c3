WITH spreads AS (
    SELECT registry_code, report_year, count(*)::INT AS activities, sum(revenue)::DOUBLE AS revenue,
           first(activity_code ORDER BY revenue DESC, activity_code) AS top_activity,
           max(part) AS top_share, 1 / sum(part * part) AS effective_activities
    FROM (SELECT *, revenue::DOUBLE / sum(revenue) OVER (PARTITION BY registry_code, report_year) AS part FROM stakes)
    GROUP BY ALL
)
SELECT a.*, a.top_activity <> b.top_activity AS top_changed
FROM spreads a LEFT JOIN spreads b ON b.registry_code = a.registry_code AND b.report_year = a.report_year - 1
