WITH tax_groups AS (
    SELECT registry_code
    FROM (
        SELECT registry_code, count(DISTINCT company_name) AS names
        FROM tax_rows
        WHERE company_name IS NOT NULL AND quarter_no IS NOT NULL
        GROUP BY registry_code, tax_year, quarter_no
    )
    GROUP BY ALL
    HAVING 2 * count(*) FILTER (names > 1) > count(*)
),
units AS (
    SELECT registry_code, tax_year, company_name, sum(turnover) AS turnover
    FROM tax_quarters JOIN tax_groups USING (registry_code)
    GROUP BY ALL
)
SELECT registry_code, tax_year, company_name, turnover::DOUBLE AS turnover,
       count(*) OVER whole AS group_units,
       turnover::DOUBLE / nullif(sum(units.turnover) OVER whole, 0)::DOUBLE AS group_share
FROM units
WINDOW whole AS (PARTITION BY registry_code, tax_year)
