SELECT f.* REPLACE (revenue::DOUBLE AS revenue, tax_turnover::DOUBLE AS tax_turnover),
       left(activity_code, 4) AS nace_code, c.registry_code IS NOT NULL AS has_company, company_name, county
FROM taxed_facts f LEFT JOIN companies c ON c.registry_code = f.registry_code
