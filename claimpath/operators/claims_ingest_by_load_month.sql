-- Every claim row with the first day of its load month.
SELECT *, CAST(date_trunc('month', load_ts) AS DATE) AS load_month FROM rx_claims
