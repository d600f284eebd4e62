-- Sequence key of each basket claim row.
SELECT c.prim_claim_id, c.load_ts, c.patient_id, p.product_group,
       strftime(c.svc_dt, '%Y-%m-%d') || '-'
       || CASE c.claim_typ WHEN 'RJ' THEN '1' WHEN 'RV' THEN '2' WHEN 'PD' THEN '3' ELSE '4' END
       || CASE WHEN c.encounter_final_claim_yn = 'Y' THEN '1'
               WHEN c.encounter_final_claim_yn = 'N' THEN '2' ELSE '3' END
       || '-' || CAST(c.prim_claim_id AS VARCHAR) AS seq
FROM rx_claims c
JOIN ndc_products p ON c.ndc_cd = p.ndc
WHERE p.product_group IN ('ALDORIN', 'ALDORIN XR', 'BRENTAVO', 'CALMEXA', 'DORVIZA', 'METRALON')
  AND c.claim_typ IN ('RJ', 'RV', 'PD')
  AND c.encounter_final_claim_yn IS NOT NULL
