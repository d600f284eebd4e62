-- Distinct deliveries that fail a rule, with the first failed rule.
SELECT prim_claim_id, load_ts, reason FROM (
    SELECT d.prim_claim_id, d.load_ts,
           CASE WHEN d.patient_id IS NULL THEN 'NULL_PATIENT'
                WHEN d.svc_dt IS NULL THEN 'NULL_SVC_DT'
                WHEN d.claim_typ IS NULL OR d.claim_typ NOT IN ('RJ', 'RV', 'PD') THEN 'BAD_STATUS'
                WHEN d.encounter_final_claim_yn IS NULL THEN 'BAD_FINAL_FLAG'
                WHEN d.ndc_cd IS NULL OR NOT regexp_full_match(d.ndc_cd, '[0-9]{11}') THEN 'BAD_NDC'
                WHEN d.ndc_cd NOT IN (SELECT ndc FROM ndc_products WHERE ndc IS NOT NULL) THEN 'UNKNOWN_NDC'
           END AS reason
    FROM (SELECT DISTINCT * FROM rx_claims) d
) WHERE reason IS NOT NULL
