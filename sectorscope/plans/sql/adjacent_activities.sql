WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY report_year, activity_code) AS members,
           count(DISTINCT registry_code) OVER (PARTITION BY report_year) AS everyone
    FROM stakes
)
SELECT report_year, a.activity_code AS activity_a, b.activity_code AS activity_b, count(*) AS shared_companies,
       count(*) / (a.members + b.members - count(*)) AS jaccard, count(*) * a.everyone / (a.members * b.members) AS lift
FROM counted a JOIN counted b USING (report_year, registry_code)
WHERE a.activity_code < b.activity_code
GROUP BY report_year, activity_a, activity_b, a.members, b.members, a.everyone
HAVING count(*) >= 2
