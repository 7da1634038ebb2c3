WITH lines AS (
    SELECT report_id, activity_code, revenue, coalesce(bool_or(lower(main_activity) = 'jah'), false) AS flagged
    FROM revenue_lines
    WHERE report_id IS NOT NULL AND activity_code IS NOT NULL AND revenue IS NOT NULL
    GROUP BY ALL
),
booked AS (
    SELECT *, first_value(activity_code) OVER (
        PARTITION BY report_id ORDER BY flagged DESC, revenue DESC, activity_code) AS main_code
    FROM lines
    JOIN (SELECT DISTINCT report_id, report_year FROM annual_reports WHERE report_year IS NOT NULL) USING (report_id)
),
usual AS (SELECT main_code AS activity_code, report_year, sum(revenue) AS usual_revenue FROM booked GROUP BY ALL)
SELECT activity_code, report_year, sum(revenue)::DOUBLE AS split_revenue,
       coalesce(sum(revenue) FILTER (main_code <> activity_code), 0)::DOUBLE AS hidden_revenue,
       coalesce(any_value(usual_revenue), 0)::DOUBLE AS main_only_revenue
FROM booked LEFT JOIN usual USING (activity_code, report_year)
GROUP BY ALL
