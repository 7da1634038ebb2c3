SELECT * REPLACE (revenue::DOUBLE AS revenue, tax_turnover::DOUBLE AS tax_turnover)
FROM (
    SELECT 1 AS run_no, * FROM (FROM taxed_facts INTERSECT FROM early_facts)
    UNION ALL
    SELECT 2, * FROM (FROM taxed_facts EXCEPT FROM early_facts)
)
