WITH moments (moment, until) AS (VALUES ('before', TIMESTAMP '2024-01-01'), ('after', TIMESTAMP 'infinity')),
states AS (
    SELECT DISTINCT ON (moment, registry_code, company_name, tax_year, quarter_no)
           moment, registry_code, company_name, tax_year, quarter_no, turnover, county
    FROM tax_rows JOIN moments ON loaded_at < until
    WHERE registry_code IS NOT NULL AND quarter_no IS NOT NULL
    ORDER BY loaded_at DESC, turnover DESC, county DESC
)
SELECT a.* EXCLUDE (moment) REPLACE (a.turnover::DOUBLE AS turnover),
       CASE WHEN b.moment IS NULL THEN 'inserted'
            WHEN a.turnover IS DISTINCT FROM b.turnover OR a.county IS DISTINCT FROM b.county THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM states a
LEFT JOIN states b
    ON b.moment = 'before' AND b.registry_code = a.registry_code AND b.company_name IS NOT DISTINCT FROM a.company_name
    AND b.tax_year = a.tax_year AND b.quarter_no = a.quarter_no
WHERE a.moment = 'after'
