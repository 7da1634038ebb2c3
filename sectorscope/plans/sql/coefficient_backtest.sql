WITH comparable AS (
    SELECT registry_code, report_year, revenue, tax_turnover
    FROM (SELECT registry_code, report_year, sum(revenue) AS revenue FROM facts GROUP BY ALL)
    JOIN yearly_tax USING (registry_code, report_year)
    WHERE revenue > 0 AND tax_turnover > 0
),
estimates AS (
    SELECT now.registry_code, now.report_year, now.revenue::DOUBLE AS revenue, now.tax_turnover::DOUBLE AS turnover,
           count(*)::INT AS base_years,
           sum(base.tax_turnover)::DOUBLE / sum(base.revenue)::DOUBLE AS coefficient
    FROM comparable now
    JOIN comparable base
      ON base.registry_code = now.registry_code AND now.report_year - base.report_year IN (1, 2)
    GROUP BY ALL
)
SELECT report_year, base_years, count(*) AS companies,
       avg(abs(ln(turnover / revenue))) AS turnover_error,
       avg(abs(ln(turnover / coefficient / revenue))) AS estimate_error,
       avg((abs(ln(turnover / revenue)) <= 0.1)::INT) AS turnover_hit_rate,
       avg((abs(ln(turnover / coefficient / revenue)) <= 0.1)::INT) AS estimate_hit_rate
FROM estimates
GROUP BY ALL
