SELECT activity_code, report_year, sum(revenue)::DOUBLE AS total_revenue, count(DISTINCT registry_code) AS companies
FROM facts
WHERE activity_code IN ('62011', '63111') AND report_year BETWEEN 2019 AND 2023
GROUP BY ALL
