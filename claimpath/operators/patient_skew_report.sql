-- Patient ids ranked by their claim rows, top ten with ties.
WITH per AS (SELECT patient_id, count(*) AS claim_rows FROM rx_claims
             WHERE patient_id IS NOT NULL GROUP BY patient_id),
r AS (SELECT *, CAST(rank() OVER (ORDER BY claim_rows DESC) AS INTEGER) AS rnk FROM per)
SELECT patient_id, claim_rows,
       claim_rows / (SELECT count(*) FROM rx_claims WHERE patient_id IS NOT NULL) AS share, rnk
FROM r WHERE rnk <= 10
