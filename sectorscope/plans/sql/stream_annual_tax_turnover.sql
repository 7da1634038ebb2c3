SELECT registry_code, tax_year, count(*) AS row_count, sum(turnover)::DOUBLE AS turnover,
       max(loaded_at)::DATE AS last_load_date
FROM tax_quarters
WHERE registry_code IS NOT NULL
GROUP BY ALL
