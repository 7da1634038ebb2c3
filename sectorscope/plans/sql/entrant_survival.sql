WITH entrants AS (SELECT activity_code, registry_code, min(report_year) AS cohort_year FROM stakes GROUP BY ALL)
SELECT activity_code, cohort_year, report_year, count(*) AS cohort_size, count(revenue) AS active,
       count(revenue) / count(*) AS survival_rate, coalesce(sum(revenue), 0)::DOUBLE AS revenue
FROM entrants
JOIN (SELECT DISTINCT report_year FROM stakes) ON report_year >= cohort_year
LEFT JOIN stakes USING (activity_code, registry_code, report_year)
WHERE cohort_year > (SELECT min(report_year) FROM stakes)
GROUP BY ALL
