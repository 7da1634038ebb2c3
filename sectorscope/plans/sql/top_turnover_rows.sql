SELECT (row_number() OVER (ORDER BY facts.revenue DESC NULLS LAST, registry_code))::INT AS rank_no,
       registry_code, company_name, revenue::DOUBLE AS revenue, report_year
FROM facts JOIN companies USING (registry_code)
WHERE report_year = 2023
QUALIFY rank_no <= 10
