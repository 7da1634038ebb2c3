WITH days AS (
    SELECT report_id, activity_code, loaded_at::DATE AS load_date, max(revenue) AS amount
    FROM revenue_lines
    WHERE revenue IS NOT NULL
    GROUP BY ALL
)
SELECT a.report_id, a.activity_code, a.load_date, b.load_date AS previous_date, b.amount::DOUBLE AS old_revenue,
       a.amount::DOUBLE AS new_revenue, (a.amount - b.amount)::DOUBLE AS difference
FROM days a ASOF JOIN days b ON a.report_id = b.report_id AND a.activity_code = b.activity_code AND a.load_date > b.load_date
WHERE a.amount <> b.amount
