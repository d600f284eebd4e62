-- Deliveries per load month, late ones and the largest lag.
SELECT CAST(date_trunc('month', CAST(load_ts AS DATE)) AS DATE) AS load_month,
       count(*) AS claim_rows,
       count(*) FILTER (WHERE date_diff('day', svc_dt, CAST(load_ts AS DATE)) > 30) AS late_rows,
       CAST(max(date_diff('day', svc_dt, CAST(load_ts AS DATE))) AS INTEGER) AS max_lag_days
FROM (SELECT DISTINCT * FROM rx_claims)
GROUP BY 1
