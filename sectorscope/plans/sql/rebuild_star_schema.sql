SELECT 2 AS run_no, * REPLACE (revenue::DOUBLE AS revenue, tax_turnover::DOUBLE AS tax_turnover)
FROM taxed_facts
