SELECT DISTINCT ON (registry_code)
       registry_code, CASE WHEN loaded_at < TIMESTAMP '2024-01-01' THEN 1 ELSE 2 END AS run_no, company_name, county
FROM tax_rows
WHERE registry_code IS NOT NULL
ORDER BY run_no, company_name IS NULL, county IS NULL, tax_year DESC, quarter_no DESC, company_name DESC, county DESC
