WITH latest AS (
    SELECT * FROM stakes QUALIFY report_year = max(report_year) OVER (PARTITION BY registry_code)
),
mixes AS (
    SELECT registry_code, activity_code[:4] AS nace_code,
           sum(revenue)::DOUBLE / (sum(sum(revenue)) OVER (PARTITION BY registry_code))::DOUBLE AS share
    FROM latest
    GROUP BY registry_code, nace_code
)
SELECT nace_code, now.tax_year, now.quarter_no, count(*) AS companies,
       sum(share * now.turnover) AS turnover,
       sum(share * earlier.turnover) AS turnover_year_before,
       sum(share * now.turnover) / sum(share * earlier.turnover) AS growth_factor
FROM quarters now
JOIN quarters earlier ON earlier.registry_code = now.registry_code AND earlier.period = now.period - 4
JOIN mixes ON mixes.registry_code = now.registry_code
WHERE now.turnover > 0 AND earlier.turnover > 0
GROUP BY ALL
