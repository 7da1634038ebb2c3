WITH RECURSIVE carried AS (
    SELECT DISTINCT registry_code, nullif(lower(trim(company_name, ' ')), '') AS plain_name
    FROM tax_quarters
    WHERE registry_code IS NOT NULL
),
links AS (
    SELECT DISTINCT a.registry_code AS reached, b.registry_code AS neighbour
    FROM carried a JOIN carried b USING (plain_name)
),
paths (registry_code, reached) AS (
    SELECT registry_code, registry_code FROM carried
    UNION
    SELECT registry_code, neighbour FROM paths JOIN links USING (reached)
)
SELECT registry_code, min(reached) AS group_code, count(*) AS group_size
FROM paths
GROUP BY ALL
