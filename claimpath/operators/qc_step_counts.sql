-- Row counts of the ten steps.
WITH basket AS (
    SELECT c.patient_id, p.product_group, c.claim_typ,
           strftime(c.svc_dt, '%Y-%m-%d') || '-' || CAST(c.prim_claim_id AS VARCHAR) AS k
    FROM rx_claims c JOIN ndc_products p ON c.ndc_cd = p.ndc
    WHERE p.product_group IN ('ALDORIN', 'ALDORIN XR', 'BRENTAVO', 'CALMEXA', 'DORVIZA', 'METRALON') AND c.claim_typ IN ('RJ', 'RV', 'PD')
      AND c.encounter_final_claim_yn IS NOT NULL
),
g AS (
    SELECT patient_id, product_group,
           count(*) AS n_rx, count(k) AS k_rx,
           count(*) FILTER (WHERE claim_typ IN ('RV', 'PD')) AS n_appr,
           count(k) FILTER (WHERE claim_typ IN ('RV', 'PD')) AS k_appr,
           count(*) FILTER (WHERE claim_typ = 'PD') AS n_fill,
           count(k) FILTER (WHERE claim_typ = 'PD') AS k_fill
    FROM basket GROUP BY patient_id, product_group
),
c AS (
    SELECT count(*) FILTER (WHERE n_rx > 0) AS a1,
           count(*) FILTER (WHERE k_rx > 0 AND patient_id IS NOT NULL) AS b1,
           count(*) FILTER (WHERE n_appr > 0) AS a2,
           count(*) FILTER (WHERE k_appr > 0 AND patient_id IS NOT NULL) AS b2,
           count(*) FILTER (WHERE n_fill > 0) AS a3,
           count(*) FILTER (WHERE k_fill > 0 AND patient_id IS NOT NULL) AS b3
    FROM g
)
SELECT * FROM (
    SELECT '1A' AS step, 'first_rx_keys' AS table_name, a1 AS row_count FROM c UNION ALL
    SELECT '1B', 'first_rx_detail', b1 FROM c UNION ALL
    SELECT '2A', 'first_approval_keys', a2 FROM c UNION ALL
    SELECT '2B', 'first_approval_detail', b2 FROM c UNION ALL
    SELECT '3A', 'first_fill_keys', a3 FROM c UNION ALL
    SELECT '3B', 'first_fill_detail', b3 FROM c UNION ALL
    SELECT '4A', 'new_to_class_rx', a1 FROM c UNION ALL
    SELECT '4B', 'new_to_class_approval', a2 FROM c UNION ALL
    SELECT '4C', 'new_to_class_fill', a3 FROM c UNION ALL
    SELECT '5', 'nbrx_journey', b1 FROM c
)
