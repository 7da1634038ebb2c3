WITH RECURSIVE members AS (
    SELECT *, count(*) OVER (PARTITION BY activity_code) AS companies
    FROM (SELECT DISTINCT activity_code, registry_code FROM stakes)
),
links AS (
    SELECT a.activity_code AS reached, b.activity_code AS neighbour
    FROM members a JOIN members b USING (registry_code)
    GROUP BY reached, neighbour, a.companies, b.companies
    HAVING count(*) >= 2 AND 10 * count(*) >= a.companies + b.companies - count(*)
),
paths (activity_code, reached) AS (
    SELECT activity_code, activity_code FROM members
    UNION
    SELECT activity_code, neighbour FROM paths JOIN links USING (reached)
)
SELECT activity_code, min(reached) AS cluster_code, count(*) AS cluster_size
FROM paths
GROUP BY ALL
