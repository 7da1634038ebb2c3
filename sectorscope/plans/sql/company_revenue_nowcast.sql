SELECT registry_code, tax_year, quarter_no, turnover::DOUBLE AS tax_turnover, coefficient,
       turnover / coefficient AS estimated_revenue
FROM quarters JOIN base_coefficients USING (registry_code)
WHERE tax_year > 2023
