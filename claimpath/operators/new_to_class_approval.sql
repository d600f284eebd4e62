-- Class flag of each key row: the key is the patient's smallest over the basket.
WITH k AS (
    SELECT c.patient_id, p.product_group,
           min(strftime(c.svc_dt, '%Y-%m-%d') || '-'
               || CASE c.claim_typ WHEN 'RJ' THEN '1' WHEN 'RV' THEN '2' WHEN 'PD' THEN '3' ELSE '4' END
               || CASE WHEN c.encounter_final_claim_yn = 'Y' THEN '1'
                       WHEN c.encounter_final_claim_yn = 'N' THEN '2' ELSE '3' END
               || '-' || CAST(c.prim_claim_id AS VARCHAR)) AS seq
    FROM rx_claims c
    JOIN ndc_products p ON c.ndc_cd = p.ndc
    WHERE p.product_group IN ('ALDORIN', 'ALDORIN XR', 'BRENTAVO', 'CALMEXA', 'DORVIZA', 'METRALON')
      AND c.claim_typ IN ('RV', 'PD')
      AND c.encounter_final_claim_yn IS NOT NULL
    GROUP BY c.patient_id, p.product_group
),
m AS (SELECT patient_id, min(seq) AS class_seq FROM k WHERE patient_id IS NOT NULL GROUP BY patient_id)
SELECT k.patient_id, k.seq AS first_appr_seq,
       CASE WHEN m.class_seq IS NULL THEN 'N' ELSE 'Y' END AS new_to_class_appr_flag
FROM k LEFT JOIN m ON k.patient_id = m.patient_id AND k.seq = m.class_seq
