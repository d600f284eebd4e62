-- Hidden rejections among distinct basket claims per product and month.
WITH b AS (
    SELECT DISTINCT c.*, p.product_group FROM rx_claims c JOIN ndc_products p ON c.ndc_cd = p.ndc
    WHERE p.product_group IN ('ALDORIN', 'ALDORIN XR', 'BRENTAVO', 'CALMEXA', 'DORVIZA', 'METRALON') AND c.claim_typ IN ('RJ', 'RV', 'PD')
      AND c.encounter_final_claim_yn IS NOT NULL AND c.svc_dt IS NOT NULL
)
SELECT product_group, CAST(date_trunc('month', svc_dt) AS DATE) AS svc_month, count(*) AS claim_rows,
       count(*) FILTER (WHERE claim_typ = 'RJ' AND encounter_final_claim_yn = 'N') AS hidden_rejections,
       count(*) FILTER (WHERE claim_typ = 'RJ' AND encounter_final_claim_yn = 'N') / count(*) AS rate
FROM b GROUP BY 1, 2
