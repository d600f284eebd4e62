-- Paid fills (current versions), patients and supply per product and month.
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY prim_claim_id ORDER BY load_ts DESC) AS rn
        FROM rx_claims) WHERE rn = 1
),
p AS (
    SELECT l.patient_id, pr.product_group, l.svc_dt,
           CASE WHEN l.days_supply_cnt IS NULL OR l.days_supply_cnt < 1 THEN 1 ELSE l.days_supply_cnt END AS s
    FROM latest l JOIN ndc_products pr ON l.ndc_cd = pr.ndc
    WHERE pr.product_group IN ('ALDORIN', 'ALDORIN XR', 'BRENTAVO', 'CALMEXA', 'DORVIZA', 'METRALON') AND l.claim_typ = 'PD' AND l.encounter_final_claim_yn IS NOT NULL
      AND l.patient_id IS NOT NULL AND l.svc_dt IS NOT NULL
)
SELECT product_group, CAST(date_trunc('month', svc_dt) AS DATE) AS svc_month, count(*) AS trx,
       count(DISTINCT patient_id) AS patients, CAST(sum(s) AS BIGINT) AS days_supply
FROM p GROUP BY 1, 2
