SELECT activity_code, left(activity_code, 4) AS nace_code,
       CASE WHEN min(loaded_at) < TIMESTAMP '2024-01-01' THEN 1 ELSE 2 END AS run_no
FROM revenue_lines
WHERE activity_code IS NOT NULL
GROUP BY activity_code
