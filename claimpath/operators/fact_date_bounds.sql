-- Earliest and latest service date of the whole fact.
SELECT CAST(min(svc_dt) AS TIMESTAMP) AS min_fact_date, CAST(max(svc_dt) AS TIMESTAMP) AS max_fact_date
FROM rx_claims
