-- Paid-claim product codes holding at least one percent of paid claims (exact counts).
SELECT ndc_cd, count(*) AS approx_rows FROM rx_claims
WHERE claim_typ = 'PD' AND ndc_cd IS NOT NULL GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM rx_claims WHERE claim_typ = 'PD' AND ndc_cd IS NOT NULL)
