WITH shares AS (
    SELECT activity_code, report_year, revenue::DOUBLE / sum(revenue) OVER market AS part,
           row_number() OVER (market ORDER BY revenue DESC) AS place
    FROM stakes
    WINDOW market AS (PARTITION BY activity_code, report_year)
),
differences AS (
    SELECT activity_code, report_year, sum(abs(a.part - b.part)) AS difference
    FROM shares a JOIN shares b USING (activity_code, report_year)
    GROUP BY ALL
)
SELECT activity_code, report_year, count(*) AS companies, 10000 * sum(part * part) AS hhi,
       sum(part) FILTER (place <= 4) AS top4_share, sum(part) FILTER (place <= 10) AS top10_share,
       any_value(difference) / (2 * count(*)) AS gini
FROM shares JOIN differences USING (activity_code, report_year)
GROUP BY ALL
