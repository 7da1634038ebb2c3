WITH facts AS (
    SELECT DISTINCT report_id, activity_code, revenue, registry_code, report_year, period_end
    FROM revenue_lines JOIN annual_reports USING (report_id)
),
yearly_tax AS (
    SELECT registry_code, tax_year AS report_year,
           sum(turnover) AS tax_turnover,
           sum(turnover) FILTER (loaded_at < TIMESTAMP '2024-01-01') AS early_tax_turnover
    FROM tax_quarters
    GROUP BY ALL
),
taxed_facts AS (
    SELECT facts.*, tax_turnover FROM facts LEFT JOIN yearly_tax USING (registry_code, report_year)
),
-- The facts as a load on 2024-01-01 would have made them.
early_facts AS (
    SELECT DISTINCT report_id, activity_code, revenue, r.registry_code, r.report_year, period_end,
                    early_tax_turnover AS tax_turnover
    FROM revenue_lines l
    JOIN annual_reports r USING (report_id)
    LEFT JOIN yearly_tax USING (registry_code, report_year)
    WHERE greatest(l.loaded_at, r.loaded_at) < TIMESTAMP '2024-01-01'
),
stakes AS (
    SELECT activity_code, report_year, registry_code, sum(revenue) AS revenue
    FROM facts
    WHERE activity_code IS NOT NULL AND report_year IS NOT NULL AND registry_code IS NOT NULL
    GROUP BY ALL
    HAVING sum(facts.revenue) > 0
),
tax_rows AS (
    SELECT *, CASE WHEN tax_quarter SIMILAR TO '1|[iI]' THEN 1
                   WHEN tax_quarter SIMILAR TO '2|[iI]{2}' THEN 2
                   WHEN tax_quarter SIMILAR TO '3|[iI]{3}' THEN 3
                   WHEN tax_quarter SIMILAR TO '4|[iI][vV]' THEN 4 END AS quarter_no
    FROM tax_quarters
),
quarters AS (
    SELECT registry_code, tax_year, quarter_no, tax_year * 4 + quarter_no - 1 AS period, sum(turnover) AS turnover
    FROM tax_rows
    WHERE registry_code IS NOT NULL AND quarter_no IS NOT NULL AND turnover IS NOT NULL
    GROUP BY ALL
),
companies AS (
    SELECT DISTINCT ON (registry_code) registry_code, company_name, county
    FROM tax_rows
    WHERE registry_code IS NOT NULL
    ORDER BY company_name IS NULL, county IS NULL, tax_year DESC, quarter_no DESC, company_name DESC, county DESC
),
base_coefficients AS (
    SELECT registry_code, sum(tax_turnover)::DOUBLE / sum(revenue)::DOUBLE AS coefficient
    FROM (SELECT registry_code, report_year, sum(revenue) AS revenue FROM facts GROUP BY ALL)
    JOIN yearly_tax USING (registry_code, report_year)
    WHERE report_year IN (2022, 2023) AND revenue > 0 AND tax_turnover > 0
    GROUP BY ALL
)
