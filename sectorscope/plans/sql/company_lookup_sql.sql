SELECT registry_code, report_year, activity_code, left(activity_code, 4) AS nace_code,
       sum(revenue)::DOUBLE AS revenue, any_value(tax_turnover)::DOUBLE AS tax_turnover
FROM taxed_facts
WHERE registry_code = '20000000' AND report_year IN (2022, 2023)
  AND registry_code IN (SELECT registry_code FROM tax_quarters)
GROUP BY ALL
