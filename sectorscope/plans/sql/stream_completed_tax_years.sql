SELECT registry_code, tax_year, max(arrived)::DATE AS completed_on,
       first(quarter_no ORDER BY arrived DESC, quarter_no DESC) AS last_quarter
FROM (
    SELECT registry_code, tax_year, quarter_no, min(loaded_at) AS arrived
    FROM tax_rows
    WHERE registry_code IS NOT NULL AND quarter_no IS NOT NULL AND turnover IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
HAVING count(*) = 4
