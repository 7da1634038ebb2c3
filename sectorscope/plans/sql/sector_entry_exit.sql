SELECT activity_code, report_year,
       count(*) FILTER (earlier IS NULL) AS entrants,
       count(*) FILTER (revenue IS NULL) AS leavers,
       count(revenue + earlier) AS stayers,
       coalesce(sum(revenue) FILTER (earlier IS NULL), 0)::DOUBLE AS entrant_revenue,
       coalesce(sum(earlier) FILTER (revenue IS NULL), 0)::DOUBLE AS leaver_revenue,
       coalesce(sum(revenue - earlier), 0)::DOUBLE AS stayer_change
FROM stakes
FULL JOIN (SELECT activity_code, registry_code, report_year + 1 AS report_year, revenue AS earlier FROM stakes)
    USING (activity_code, registry_code, report_year)
WHERE report_year IN (SELECT report_year FROM stakes INTERSECT SELECT report_year + 1 FROM stakes)
GROUP BY ALL
