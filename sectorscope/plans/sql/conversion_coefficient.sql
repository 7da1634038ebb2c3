SELECT company_name, registry_code, sum(tax_turnover)::DOUBLE / nullif(sum(revenue), 0) AS coefficient
FROM taxed_facts JOIN companies USING (registry_code)
WHERE report_year IN (2022, 2023)
GROUP BY ALL
