SELECT registry_code,
       first(company_name ORDER BY tax_year DESC, quarter_no DESC NULLS LAST, loaded_at DESC, company_name DESC)
           FILTER (company_name IS NOT NULL) AS company_name,
       first(county ORDER BY tax_year DESC, quarter_no DESC NULLS LAST, loaded_at DESC, county DESC)
           FILTER (county IS NOT NULL) AS county
FROM tax_rows
WHERE registry_code IS NOT NULL
GROUP BY registry_code
