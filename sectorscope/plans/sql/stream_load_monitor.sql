SELECT strftime(time_bucket(INTERVAL 10 MINUTES, loaded_at), '%Y-%m-%d %H:%M') AS window_start, count(*) AS row_count,
       count(*) - count(registry_code) AS null_codes, count(*) - count(turnover) AS null_amounts,
       count(*) - count(quarter_no) AS bad_quarters,
       count(*) FILTER (year(loaded_at) * 4 + quarter(loaded_at) >= tax_year * 4 + quarter_no + 2) AS late_rows
FROM tax_rows
GROUP BY ALL
