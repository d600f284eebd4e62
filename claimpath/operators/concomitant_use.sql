-- Patients with two basket products covered together for at least thirty days.
WITH RECURSIVE latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY prim_claim_id ORDER BY load_ts DESC) AS rn
        FROM rx_claims) WHERE rn = 1
),
p AS (
    SELECT l.patient_id, pr.product_group, l.svc_dt,
           CASE WHEN l.days_supply_cnt IS NULL OR l.days_supply_cnt < 1 THEN 1 ELSE l.days_supply_cnt END AS s,
           row_number() OVER (PARTITION BY l.patient_id, pr.product_group
                              ORDER BY l.svc_dt, CAST(l.prim_claim_id AS VARCHAR)) AS rn
    FROM latest l JOIN ndc_products pr ON l.ndc_cd = pr.ndc
    WHERE pr.product_group IN ('ALDORIN', 'ALDORIN XR', 'BRENTAVO', 'CALMEXA', 'DORVIZA', 'METRALON') AND l.claim_typ = 'PD' AND l.encounter_final_claim_yn IS NOT NULL
      AND l.patient_id IS NOT NULL AND l.svc_dt IS NOT NULL
),
walk(patient_id, product_group, rn, svc_dt, start_d, end_d, ep) AS (
    SELECT patient_id, product_group, rn, svc_dt, svc_dt, svc_dt + s - 1, 1 FROM p WHERE rn = 1
    UNION ALL
    SELECT p.patient_id, p.product_group, p.rn, p.svc_dt,
           greatest(p.svc_dt, w.end_d + 1), greatest(p.svc_dt, w.end_d + 1) + p.s - 1,
           w.ep + CASE WHEN p.svc_dt - w.end_d - 1 > 60 THEN 1 ELSE 0 END
    FROM walk w JOIN p ON p.patient_id = w.patient_id AND p.product_group = w.product_group
                      AND p.rn = w.rn + 1
),
days AS (
    SELECT DISTINCT w.patient_id, w.product_group, CAST(d.day AS DATE) AS day
    FROM walk w, LATERAL (SELECT unnest(generate_series(w.start_d, w.end_d, INTERVAL 1 DAY)) AS day) d
),
both_days AS (
    SELECT a.patient_id, a.product_group AS product_a, b.product_group AS product_b, count(*) AS n
    FROM days a JOIN days b ON a.patient_id = b.patient_id AND a.day = b.day
                            AND a.product_group < b.product_group
    GROUP BY 1, 2, 3
)
SELECT product_a, product_b, count(DISTINCT patient_id) AS patients
FROM both_days WHERE n >= 30 GROUP BY 1, 2
