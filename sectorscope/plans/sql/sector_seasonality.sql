WITH patterns AS (
    SELECT registry_code, tax_year AS report_year, quarter_no, turnover::DOUBLE / sum(turnover) OVER whole_year AS part
    FROM quarters
    WHERE turnover > 0
    WINDOW whole_year AS (PARTITION BY registry_code, tax_year)
    QUALIFY count(*) OVER whole_year = 4
)
SELECT *, 4 * revenue / sum(revenue) OVER (PARTITION BY activity_code) AS seasonal_index
FROM (
    SELECT activity_code, quarter_no, sum(revenue * part) AS revenue
    FROM stakes JOIN patterns USING (registry_code, report_year)
    GROUP BY ALL
)
