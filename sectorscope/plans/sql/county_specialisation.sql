WITH counties AS (
    SELECT DISTINCT ON (registry_code) registry_code, upper(county) AS home
    FROM tax_quarters
    WHERE county IS NOT NULL
    ORDER BY tax_year DESC, loaded_at DESC, county DESC
),
markets AS (
    SELECT home AS county, left(activity_code, 4) AS nace_code, report_year, sum(revenue)::DOUBLE AS revenue,
           count(DISTINCT registry_code) AS companies
    FROM stakes JOIN counties USING (registry_code)
    GROUP BY ALL
)
SELECT *, (revenue / sum(revenue) OVER (PARTITION BY county, report_year))
          / (sum(revenue) OVER (PARTITION BY nace_code, report_year) / sum(revenue) OVER (PARTITION BY report_year))
          AS location_quotient
FROM markets
