SELECT report_year, level_name, level_code, sum(revenue)::DOUBLE AS total_revenue,
       count(DISTINCT registry_code) AS companies
FROM (
    SELECT *, unnest(['activity', 'nace', 'division', 'all']) AS level_name,
           unnest([activity_code, left(activity_code, 4), left(activity_code, 2), '']) AS level_code
    FROM facts
    WHERE activity_code IS NOT NULL AND report_year IS NOT NULL
)
GROUP BY ALL
