WITH years AS (SELECT DISTINCT report_year FROM facts WHERE report_year IS NOT NULL ORDER BY 1 DESC LIMIT 2)
SELECT registry_code, count(*)::INT AS years_used, sum(earned)::DOUBLE AS revenue,
       sum(declared)::DOUBLE AS tax_turnover, sum(declared)::DOUBLE / nullif(sum(earned), 0) AS coefficient
FROM (
    SELECT registry_code, report_year, sum(revenue) AS earned, any_value(tax_turnover) AS declared
    FROM taxed_facts
    GROUP BY ALL
)
WHERE report_year IN (FROM years) AND registry_code IN (SELECT registry_code FROM tax_quarters)
GROUP BY ALL
