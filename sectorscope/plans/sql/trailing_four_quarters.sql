SELECT registry_code, a.tax_year, a.quarter_no, a.turnover::DOUBLE AS turnover,
       (sum(b.turnover) FILTER (b.period > a.period - 4))::DOUBLE AS trailing_turnover,
       (count(*) FILTER (b.period > a.period - 4))::INT AS quarters_present,
       a.turnover::DOUBLE / max(b.turnover) FILTER (b.period = a.period - 4 AND b.turnover > 0) AS growth_factor
FROM quarters a JOIN quarters b USING (registry_code)
WHERE b.period BETWEEN a.period - 4 AND a.period
GROUP BY registry_code, a.tax_year, a.quarter_no, a.turnover
