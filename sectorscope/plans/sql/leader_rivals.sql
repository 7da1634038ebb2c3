WITH latest AS (FROM stakes WHERE report_year = 2023),
leaders AS (SELECT first(registry_code ORDER BY revenue DESC, registry_code) FROM latest GROUP BY activity_code),
rivalries AS (
    SELECT a.registry_code AS leader_code, b.registry_code AS rival_code, count(*)::INT AS shared_activities,
           sum(least(a.revenue, b.revenue)) AS amount
    FROM latest a JOIN latest b USING (activity_code)
    WHERE a.registry_code IN (FROM leaders) AND a.registry_code <> b.registry_code
    GROUP BY ALL
)
SELECT leader_code, (row_number() OVER (PARTITION BY leader_code ORDER BY amount DESC, rival_code))::INT AS rank_no,
       rival_code, shared_activities, amount::DOUBLE AS overlap
FROM rivalries
QUALIFY rank_no <= 10
