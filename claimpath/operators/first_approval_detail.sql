-- Whole first approval claim per patient and basket product, with lookups.
WITH basket AS (
    SELECT c.*, p.product_group,
           strftime(c.svc_dt, '%Y-%m-%d') || '-'
           || CASE WHEN c.claim_typ = 'RJ' THEN '1' WHEN c.claim_typ = 'RV' THEN '2'
                   WHEN c.claim_typ = 'PD' THEN '3' ELSE '4' END
           || CASE WHEN c.encounter_final_claim_yn = 'Y' THEN '1'
                   WHEN c.encounter_final_claim_yn = 'N' THEN '2' ELSE '3' END
           || '-' || CAST(c.prim_claim_id AS VARCHAR) AS seq
    FROM rx_claims c
    JOIN ndc_products p ON c.ndc_cd = p.ndc
    WHERE p.product_group IN ('ALDORIN', 'ALDORIN XR', 'BRENTAVO', 'CALMEXA', 'DORVIZA', 'METRALON')
      AND c.claim_typ IN ('RV', 'PD')
      AND c.encounter_final_claim_yn IS NOT NULL
),
w AS (
    SELECT * FROM (
        SELECT b.*, row_number() OVER (PARTITION BY patient_id, product_group
                                       ORDER BY seq, load_ts) AS rn
        FROM basket b WHERE seq IS NOT NULL AND patient_id IS NOT NULL
    ) WHERE rn = 1
)
SELECT
    w.patient_id,
    w.pharmacy_id,
    w.provider_id,
    w.product_group,
    w.ndc_cd,
    w.svc_dt AS first_appr_date,
    w.seq AS first_appr_seq,
    w.data_grade AS first_appr_data_grade,
    w.claim_typ AS first_appr_status,
    w.reject_cd AS first_appr_rej_code,
    w.prim_plan_key AS first_appr_prim_plan_key,
    w.days_supply_cnt AS first_appr_days_supply_cnt,
    w.dspnsd_qty AS first_appr_dspnsd_qty,
    w.std_copay AS first_appr_std_copay,
    w.prim_pat_pay_amt AS first_appr_prim_copay,
    w.prim_pat_pay_amt_30 AS first_appr_prim_copay_30,
    w.prim_pat_pay_amt_index AS first_appr_prim_copay_index,
    w.prim_pat_pay_amt_30_index AS first_appr_prim_copay_30_index,
    w.final_opc AS first_appr_opc,
    w.final_opc_30 AS first_appr_opc_30,
    w.final_opc_index AS first_appr_opc_index,
    w.final_opc_30_index AS first_appr_opc_30_index,
    w.rxs_30 AS first_appr_rxs_30,
    w.sec_plan_key AS first_appr_sec_plan_key,
    g.lifecycle_status AS first_appr_lifecycle_status,
    g.plan_lvl AS first_appr_plan_lvl,
    g.pt_fin_data_lvl AS first_appr_pt_fin_data_lvl,
    g.cob_yn AS first_appr_cob_yn,
    ph.chnl_cd AS first_appr_chnl_cd,
    w.provider_id AS first_appr_provider_id,
    w.supplier_id AS first_appr_supplier_id
FROM w
LEFT JOIN data_grades g ON w.data_grade = g.data_grade
LEFT JOIN pharmacies ph ON w.pharmacy_id = ph.pharmacy_id
