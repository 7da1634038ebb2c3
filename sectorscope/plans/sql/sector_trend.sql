SELECT activity_code, report_year, sum(revenue)::DOUBLE AS total_revenue
FROM facts
GROUP BY ALL
