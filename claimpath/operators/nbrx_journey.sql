-- The journey by one aggregate: each milestone is the claim with the smallest
-- sequence key among those that count for it, kept whole.
WITH attempts AS (
    SELECT claims.* REPLACE (coalesce(load_ts, TIMESTAMP '1970-01-01') AS load_ts), product_group,
           lifecycle_status, plan_lvl, pt_fin_data_lvl, cob_yn, chnl_cd,
           concat_ws('-', strftime(svc_dt, '%Y-%m-%d'),
                     list_position(['RJ', 'RV', 'PD'], claim_typ)
                     || coalesce(nullif(list_position(['Y', 'N'], encounter_final_claim_yn), 0), 3)::VARCHAR,
                     prim_claim_id) AS seq,
           coalesce(if(reject_cd IN ('69', '76', '56', 'N8'), list_filter(
               [rjct_rsn_2_cd, rjct_rsn_3_cd], lambda r: r NOT IN ('69', '76', '56', 'N8'))[1], NULL),
               reject_cd) AS reject
    FROM rx_claims AS claims
    JOIN ndc_products ON ndc = ndc_cd
    LEFT JOIN data_grades USING (data_grade)
    LEFT JOIN pharmacies USING (pharmacy_id)
    WHERE product_group IN ('ALDORIN', 'ALDORIN XR', 'BRENTAVO', 'CALMEXA', 'DORVIZA', 'METRALON')
      AND claim_typ IN ('RJ', 'RV', 'PD') AND encounter_final_claim_yn IS NOT NULL
      AND patient_id IS NOT NULL AND svc_dt IS NOT NULL AND prim_claim_id IS NOT NULL
), milestones AS (
    SELECT patient_id, product_group,
           min_by(attempts, seq || load_ts) AS rx,
           min_by(attempts, seq || load_ts) FILTER (claim_typ <> 'RJ') AS approval,
           min_by(attempts, seq || load_ts) FILTER (claim_typ = 'PD') AS fill
    FROM attempts
    GROUP BY ALL
)
SELECT
    (SELECT min(svc_dt)::TIMESTAMP FROM rx_claims) AS min_fact_date,
    (SELECT max(svc_dt)::TIMESTAMP FROM rx_claims) AS max_fact_date,
    patient_id,
    rx.pharmacy_id,
    rx.provider_id,
    product_group,
    rx.ndc_cd,
    rx.svc_dt AS first_rx_date,
    rx.seq AS first_rx_seq,
    rx.data_grade AS first_rx_data_grade,
    rx.claim_typ AS first_rx_status,
    rx.reject AS first_rx_rej_code,
    rx.prim_plan_key AS first_rx_prim_plan_key,
    rx.days_supply_cnt AS first_rx_days_supply_cnt,
    rx.dspnsd_qty AS first_rx_dspnsd_qty,
    rx.std_copay AS first_rx_std_copay,
    rx.prim_pat_pay_amt AS first_rx_prim_copay,
    rx.prim_pat_pay_amt_30 AS first_rx_prim_copay_30,
    rx.prim_pat_pay_amt_index AS first_rx_prim_copay_index,
    rx.prim_pat_pay_amt_30_index AS first_rx_prim_copay_30_index,
    rx.final_opc AS first_rx_opc,
    rx.final_opc_30 AS first_rx_opc_30,
    rx.final_opc_index AS first_rx_opc_index,
    rx.final_opc_30_index AS first_rx_opc_30_index,
    rx.rxs_30 AS first_rx_rxs_30,
    rx.sec_plan_key AS first_rx_sec_plan_key,
    rx.lifecycle_status AS first_rx_lifecycle_status,
    rx.plan_lvl AS first_rx_plan_lvl,
    rx.pt_fin_data_lvl AS first_rx_pt_fin_data_lvl,
    rx.cob_yn AS first_rx_cob_yn,
    rx.chnl_cd AS first_rx_chnl_cd,
    rx.provider_id AS first_rx_provider_id,
    rx.supplier_id AS first_rx_supplier_id,
    approval.svc_dt AS first_appr_date,
    approval.seq AS first_appr_seq,
    approval.data_grade AS first_appr_data_grade,
    approval.claim_typ AS first_appr_status,
    approval.prim_plan_key AS first_appr_prim_plan_key,
    approval.days_supply_cnt AS first_appr_days_supply_cnt,
    approval.dspnsd_qty AS first_appr_dspnsd_qty,
    approval.std_copay AS first_appr_std_copay,
    approval.prim_pat_pay_amt AS first_appr_prim_copay,
    approval.prim_pat_pay_amt_30 AS first_appr_prim_copay_30,
    approval.prim_pat_pay_amt_index AS first_appr_prim_copay_index,
    approval.prim_pat_pay_amt_30_index AS first_appr_prim_copay_30_index,
    approval.final_opc AS first_appr_opc,
    approval.final_opc_30 AS first_appr_opc_30,
    approval.final_opc_index AS first_appr_opc_index,
    approval.final_opc_30_index AS first_appr_opc_30_index,
    approval.rxs_30 AS first_appr_rxs_30,
    approval.sec_plan_key AS first_appr_sec_plan_key,
    approval.lifecycle_status AS first_appr_lifecycle_status,
    approval.plan_lvl AS first_appr_plan_lvl,
    approval.pt_fin_data_lvl AS first_appr_pt_fin_data_lvl,
    approval.cob_yn AS first_appr_cob_yn,
    approval.chnl_cd AS first_appr_chnl_cd,
    approval.provider_id AS first_appr_provider_id,
    approval.supplier_id AS first_appr_supplier_id,
    CAST(date_diff('day', rx.svc_dt, approval.svc_dt) AS INTEGER) AS days_rx_to_appr,
    fill.svc_dt AS first_fill_date,
    fill.seq AS first_fill_seq,
    fill.data_grade AS first_fill_data_grade,
    fill.prim_plan_key AS first_fill_prim_plan_key,
    fill.days_supply_cnt AS first_fill_days_supply_cnt,
    fill.dspnsd_qty AS first_fill_dspnsd_qty,
    fill.std_copay AS first_fill_std_copay,
    fill.prim_pat_pay_amt AS first_fill_prim_copay,
    fill.prim_pat_pay_amt_30 AS first_fill_prim_copay_30,
    fill.prim_pat_pay_amt_index AS first_fill_prim_copay_index,
    fill.prim_pat_pay_amt_30_index AS first_fill_prim_copay_30_index,
    fill.final_opc AS first_fill_opc,
    fill.final_opc_30 AS first_fill_opc_30,
    fill.final_opc_index AS first_fill_opc_index,
    fill.final_opc_30_index AS first_fill_opc_30_index,
    fill.rxs_30 AS first_fill_rxs_30,
    fill.sec_plan_key AS first_fill_sec_plan_key,
    fill.lifecycle_status AS first_fill_lifecycle_status,
    fill.plan_lvl AS first_fill_plan_lvl,
    fill.pt_fin_data_lvl AS first_fill_pt_fin_data_lvl,
    fill.cob_yn AS first_fill_cob_yn,
    fill.chnl_cd AS first_fill_chnl_cd,
    fill.provider_id AS first_fill_provider_id,
    fill.supplier_id AS first_fill_supplier_id,
    CAST(date_diff('day', rx.svc_dt, fill.svc_dt) AS INTEGER) AS days_rx_to_fill,
    CAST(date_diff('day', approval.svc_dt, fill.svc_dt) AS INTEGER) AS days_appr_to_fill,
    CASE rx.seq WHEN min(rx.seq) OVER patient THEN 'Y' ELSE 'N' END AS new_to_class_rx_flag,
    CASE WHEN approval IS NOT NULL THEN if(approval.seq = min(approval.seq) OVER patient, 'Y', 'N') END
        AS new_to_class_appr_flag,
    CASE WHEN fill IS NOT NULL THEN if(fill.seq = min(fill.seq) OVER patient, 'Y', 'N') END
        AS new_to_class_fill_flag
FROM milestones
WINDOW patient AS (PARTITION BY patient_id)
