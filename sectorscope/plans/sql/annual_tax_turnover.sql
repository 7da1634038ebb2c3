SELECT registry_code, tax_year, count(*) AS row_count, sum(turnover)::DOUBLE AS turnover,
       (sum(turnover) FILTER (quarter_no = 1))::DOUBLE AS q1, (sum(turnover) FILTER (quarter_no = 2))::DOUBLE AS q2,
       (sum(turnover) FILTER (quarter_no = 3))::DOUBLE AS q3, (sum(turnover) FILTER (quarter_no = 4))::DOUBLE AS q4,
       (count(DISTINCT quarter_no) FILTER (turnover IS NOT NULL))::INT AS quarters_filled
FROM tax_rows
GROUP BY ALL
