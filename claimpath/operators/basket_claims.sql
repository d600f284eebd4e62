-- Basket claims: exact product group, known status, present final flag.
SELECT c.*, p.product_group
FROM rx_claims c
JOIN ndc_products p ON c.ndc_cd = p.ndc
WHERE p.product_group IN ('ALDORIN', 'ALDORIN XR', 'BRENTAVO', 'CALMEXA', 'DORVIZA', 'METRALON')
  AND c.claim_typ IN ('RJ', 'RV', 'PD')
  AND c.encounter_final_claim_yn IS NOT NULL
