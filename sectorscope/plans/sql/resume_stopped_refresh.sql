SELECT activity_code, report_year, count(*) AS fact_rows, count(*) AS distinct_ids,
       sum(revenue)::DOUBLE AS total_revenue,
       count(*) FILTER (registry_code IN (SELECT registry_code FROM tax_quarters)) AS facts_with_company
FROM (FROM early_facts UNION FROM taxed_facts)
GROUP BY ALL
