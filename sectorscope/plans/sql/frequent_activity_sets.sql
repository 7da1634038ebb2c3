WITH RECURSIVE items AS (
    SELECT DISTINCT report_id, activity_code FROM revenue_lines WHERE report_id IS NOT NULL AND activity_code IS NOT NULL
),
subsets (report_id, codes) AS (
    SELECT report_id, [activity_code] FROM items
    UNION ALL
    SELECT report_id, list_append(codes, activity_code) FROM subsets JOIN items USING (report_id)
    WHERE activity_code > codes[-1]
)
SELECT array_to_string(codes, ',') AS activity_set, len(codes)::INT AS set_size, count(*) AS report_count,
       count(*) / (SELECT count(DISTINCT report_id) FROM items) AS support
FROM subsets
WHERE len(codes) >= 2
GROUP BY codes
HAVING count(*) >= 5 AND count(*) * 2000 >= (SELECT count(DISTINCT report_id) FROM items)
