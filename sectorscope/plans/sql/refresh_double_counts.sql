WITH stale AS (
    SELECT activity_code, report_year, count(*) AS stale_rows, sum(revenue)::DOUBLE AS double_counted_revenue
    FROM (FROM early_facts EXCEPT FROM taxed_facts)
    GROUP BY ALL
)
SELECT s.*, sum(f.revenue)::DOUBLE AS rebuilt_revenue
FROM stale s
JOIN facts f
    ON f.activity_code IS NOT DISTINCT FROM s.activity_code AND f.report_year IS NOT DISTINCT FROM s.report_year
GROUP BY ALL
