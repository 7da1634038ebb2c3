WITH ranked AS (
    SELECT *, revenue::DOUBLE / sum(revenue) OVER market AS market_share,
           rank() OVER (market ORDER BY revenue DESC) AS rank_no,
           (sum(revenue) OVER (market ORDER BY revenue DESC))::DOUBLE / sum(revenue) OVER market AS cumulative_share
    FROM stakes
    WINDOW market AS (PARTITION BY activity_code, report_year)
)
SELECT a.* REPLACE (a.revenue::DOUBLE AS revenue), b.rank_no AS previous_rank
FROM ranked a
LEFT JOIN ranked b
    ON b.activity_code = a.activity_code AND b.registry_code = a.registry_code AND b.report_year = a.report_year - 1
