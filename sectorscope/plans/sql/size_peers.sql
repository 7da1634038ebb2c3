SELECT a.activity_code, a.report_year, a.registry_code, a.revenue::DOUBLE AS revenue,
       count(b.revenue) AS peer_count, coalesce(sum(b.revenue), 0)::DOUBLE AS peer_revenue
FROM stakes a
LEFT JOIN stakes b
    ON b.activity_code = a.activity_code AND b.report_year = a.report_year AND b.registry_code <> a.registry_code
    AND 2 * b.revenue >= a.revenue AND b.revenue <= 2 * a.revenue
GROUP BY ALL
