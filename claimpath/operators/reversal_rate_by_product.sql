-- Reversals among distinct paid or reversed basket claims per product and year.
WITH b AS (
    SELECT DISTINCT c.*, p.product_group FROM rx_claims c JOIN ndc_products p ON c.ndc_cd = p.ndc
    WHERE p.product_group IN ('ALDORIN', 'ALDORIN XR', 'BRENTAVO', 'CALMEXA', 'DORVIZA', 'METRALON') AND c.claim_typ IN ('RV', 'PD')
      AND c.encounter_final_claim_yn IS NOT NULL AND c.svc_dt IS NOT NULL
)
SELECT product_group, CAST(year(svc_dt) AS INTEGER) AS svc_year,
       count(*) FILTER (WHERE claim_typ = 'PD') AS paid_rows,
       count(*) FILTER (WHERE claim_typ = 'RV') AS reversed_rows,
       count(*) FILTER (WHERE claim_typ = 'RV') / count(*) AS rv_share
FROM b GROUP BY 1, 2
