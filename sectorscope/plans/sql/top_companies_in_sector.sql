SELECT activity_code, report_year,
       (row_number() OVER (PARTITION BY activity_code, report_year ORDER BY total DESC, registry_code))::INT AS rank_no,
       registry_code, company_name, total::DOUBLE AS revenue
FROM (SELECT activity_code, report_year, registry_code, sum(revenue) AS total FROM facts GROUP BY ALL)
JOIN companies USING (registry_code)
WHERE activity_code IS NOT NULL AND report_year IS NOT NULL AND total IS NOT NULL
QUALIFY rank_no <= 10
