WITH kept AS (
    SELECT DISTINCT ON (registry_code, tax_year, quarter_no) *, tax_year * 4 + quarter_no AS period
    FROM tax_rows
    WHERE registry_code IS NOT NULL AND quarter_no IS NOT NULL AND company_name IS NOT NULL AND county IS NOT NULL
    ORDER BY loaded_at DESC, company_name DESC, county DESC
),
stretches AS (
    SELECT *, row_number() OVER (PARTITION BY registry_code ORDER BY period)
              - row_number() OVER (PARTITION BY registry_code, company_name, county ORDER BY period) AS stretch
    FROM kept
)
SELECT registry_code, (row_number() OVER in_time)::INT AS version_no, company_name, county,
       min(tax_year) AS from_year, arg_min(quarter_no, period) AS from_quarter,
       max(tax_year) AS to_year, arg_max(quarter_no, period) AS to_quarter,
       lead(stretch) OVER in_time IS NULL AS is_current
FROM stretches
GROUP BY registry_code, company_name, county, stretch
WINDOW in_time AS (PARTITION BY registry_code ORDER BY min(period))
