SELECT activity_code, report_year, count(*) AS companies, avg(amount) AS mean_revenue,
       quantile_cont(amount, 0.10) AS p10, quantile_cont(amount, 0.25) AS p25, quantile_cont(amount, 0.50) AS p50,
       quantile_cont(amount, 0.75) AS p75, quantile_cont(amount, 0.90) AS p90
FROM (SELECT *, revenue::DOUBLE AS amount FROM stakes)
GROUP BY ALL
