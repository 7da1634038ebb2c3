WITH missing AS (
    SELECT registry_code, unnest(range(min(period), max(period)))::INT AS period FROM quarters GROUP BY registry_code
    EXCEPT
    SELECT registry_code, period FROM quarters
)
SELECT registry_code, min(period) // 4 AS from_year, min(period) % 4 + 1 AS from_quarter,
       max(period) // 4 AS to_year, max(period) % 4 + 1 AS to_quarter, count(*)::INT AS quarters_missing
FROM (SELECT *, period - row_number() OVER (PARTITION BY registry_code ORDER BY period) AS gap FROM missing)
GROUP BY registry_code, gap
