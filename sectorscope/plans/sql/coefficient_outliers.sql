WITH sectors AS (
    SELECT registry_code, left(first(activity_code ORDER BY revenue DESC, activity_code), 4) AS nace_code
    FROM stakes
    WHERE report_year = 2023
    GROUP BY ALL
)
SELECT *, median(coefficient) OVER sector AS sector_median, coefficient / sector_median AS times_median
FROM sectors JOIN base_coefficients USING (registry_code)
WINDOW sector AS (PARTITION BY nace_code)
QUALIFY count(*) OVER sector >= 3 AND coefficient > 2 * sector_median
